"""Main text of web pages by two passes over their blocks.

The first pass decides every block that can be decided by itself: page parts
that never hold the article (menus, forms, notices, comments), blocks made of
links, and long enough running text, known by its share of stop words.  The
second pass gives each remaining short block the label of its nearest decided
neighbours, first within the same part of the page.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Frequent function words of larger European languages.
STOP_WORDS = frozenset(
    """
    a an and are as at be been but by can for from had has have he her his i if in into is it its more no not of on
    one or our she so than that the their there they this to was we were what when which who will with would you your
    aber als am an auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen einer er es für
    hat ich ihr im in ist mit nach nicht noch nur oder sich sie sind so über um und uns von vor war was wie wird wir zu zum zur
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur lui mais ne nous on ou où par pas
    plus pour qu que qui sa se ses son sont sur un une vous y
    al como con de del el ella en entre era es esta este fue ha la las lo los más no o para pero por que se sin su sus un una y ya
    che ci come da del della di e gli ha i il le ma nel nella non per più si sono una
    ao as com da das do dos e em foi mais na não nas no nos o os ou para pela pelo por se seu sua um uma
    aan bij dat de een en er het hij ik in is met naar niet of om ook op te van voor was wat wij ze zijn
    """.split()
)

RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
DRAWINGS = {"svg", "math"}
#: Elements whose text never counts, while the block around them goes on after their end.
CONTROLS = {"object", "select", "button"}
OUTSIDE = {"nav", "footer", "aside", "form", "dialog", "menu", "head"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
ZONES = OUTSIDE | {"article", "main", "section", "header", "div", "body", "table", "ul", "ol"}
#: Words in class, id or role that name a page part outside the article.
PART_NAMES = frozenset(
    """
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    footer gdpr masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted promotion related
    replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget alert contentinfo complementary
    """.split()
)
#: Words that may stand beside these in one class without changing what it names.
PLAIN_NAMES = frozenset("area bar block bottom box container content group inner left links list main outer page panel post right row section site top user wrap wrapper".split())
TAG = re.compile(r"""<(?:!--(?:.*?-->|.*)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*>?))""", re.S)
#: Why an element is outside the article: by its class or id alone, which may also name a mere wrapper, or for sure.
BY_NAME, FOR_SURE = 1, 2
#: The elements that hold the article; one in another is worth what the greater is.
HOLDERS = {"main": 1, "article": 2}
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""\shidden(?=[\s>=/])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
#: In a drawing: its end tag, the borders of elements that may hold HTML, and tags that only stand on the page itself.
DRAWING_PART = re.compile(
    r"""<!--(?:.*?-->|.*)|(?P<end></(?:svg|math)(?=[\s/>])[^>]*>?)
    |<(?P<leave>/?)(?P<holds_html>foreignObject|annotation-xml|desc|title|mi|mn|mo|ms|mtext)(?=[\s/>])
    |(?P<page></?(?:article|aside|b|blockquote|body|br|center|code|dd|div|dl|dt|em|footer|h[1-6]|head|header|hr|i|img|li|main|menu|nav|ol|p|pre|section|small|span|strong|sub|sup|table|ul)(?=[\s/>]))""",
    re.I | re.S | re.X,
)
WORD = re.compile(r"[^\W\d_]+")
SENTENCE_END = re.compile(r"[.!?…](?=\s|$)|[。！？।]")


@dataclass
class Block:
    """Text between two block borders, and where on the page it stands."""

    zones: tuple[int, ...]
    outside: int
    article: int
    heading: bool = False
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


def words_of(value: str) -> set[str]:
    """The lower-case words of a class, id or role, split at capitals too."""
    return set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower()))


def names_part(value: str) -> bool:
    """Whether one of the names in a class, id or role means a part outside the
    article.  "site-footer" does; "has-sidebar" or "builder-widget-text" say
    something else about the element."""
    return any((words := words_of(name) - {""}) & PART_NAMES and words <= PART_NAMES | PLAIN_NAMES for name in value.split())


def names_other_part(attributes: str) -> int:
    """``FOR_SURE`` if hidden or if the role names a part outside the article,
    ``BY_NAME`` if only class or id do, else 0."""
    if "=" not in attributes:
        return 0
    named = {kind.lower() for kind, *value in NAMED.findall(attributes) if names_part("".join(value))}
    return FOR_SURE if "role" in named or HIDDEN.search(attributes) else BY_NAME if named else 0


def outside_article(name: str, attributes: str, around: int, holder: int) -> int:
    """Why a new element is outside the article, 0 if it is not.  ``around`` is
    the same for the element that it stands in, ``holder`` the greatest of the
    ``HOLDERS`` around it.

    A main or article element is inside again where only a class or id spoke
    against it, as "content-sidebar-wrap" does.  Comments are not: articles
    within another article, or named a comment."""
    if name in OUTSIDE or (name == "header" and not holder):
        return FOR_SURE
    if name == "main" or (name == "article" and holder < HOLDERS[name]):
        comment = name == "article" and any(words_of("".join(value)) & {"comment", "reply"} for _, *value in NAMED.findall(attributes))
        return around if around == FOR_SURE or comment else 0
    return around if name in ("body", "html", "article") else max(around, names_other_part(attributes))


def end_of_drawing(page: str, at: int) -> int:
    """Where the page goes on when a drawing starts before ``at``: after its
    end tag or, if that is missing, at the next tag that no drawing holds."""
    html_inside = False
    for part in DRAWING_PART.finditer(page, at):
        if part["end"]:
            return part.end()
        if part["holds_html"]:
            html_inside = not part["leave"]
        elif part["page"] and not html_inside:
            return part.start()
    return len(page)


def has_end(name: str, page: str, at: int) -> bool:
    """Whether an end tag follows before the next start tag of that name."""
    found = re.compile(rf"<(/?){name}(?=[\s/>])", re.I).search(page, at)
    return bool(found and found[1])


FORM = re.compile(r"<(/?)form(?=[\s/>])", re.I)


def forms_around_page(page: str, share: float = 0.6) -> set[int]:
    """Where forms start that hold most of the page, as some frameworks write it."""
    found, start = set(), None
    for tag in FORM.finditer(page):
        if not tag[1]:
            start = tag.start() if start is None else start
        elif start is not None:
            if tag.start() - start > share * len(page):
                found.add(start)
            start = None
    return found


def blocks_of(page: str) -> list[Block]:
    """The non-empty blocks of a page in order."""
    blocks: list[Block] = []
    #: Open elements: name, numbers of the open zones up to it, why outside the article, greatest of the holders around,
    #: and, within a control, the block that goes on after it.
    stack: list[tuple[str, tuple[int, ...], int, int, Block | None]] = [("", (), 0, 0, None)]
    #: Where in the stack the open elements of each name are.
    places: defaultdict[str, list[int]] = defaultdict(list)
    current, number, links, at = None, 0, 0, 0
    page_forms = forms_around_page(page)

    def border(heading: bool = False) -> None:
        nonlocal current
        current = Block(*stack[-1][1:4], heading)
        if stack[-1][4] is None:
            blocks.append(current)

    def close(depth: int) -> None:
        while len(stack) > depth:
            places[stack.pop()[0]].pop()

    border()
    while (tag := TAG.search(page, at)) is not None:
        if tag.start() > at:
            text = html.unescape(page[at : tag.start()])
            current.parts.append(text)
            if links:
                current.link_chars += len("".join(text.split()))
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if tag.start() in page_forms:
            name = "div"
        if tag[1]:
            if name == "a":
                links = 0
            depth = places[name][-1] if places[name] else 0
            interrupted = stack[depth][4] if name in CONTROLS else None
            if depth and not (name in INLINE and any(stack[i][0] not in INLINE for i in range(depth + 1, len(stack)))):
                close(depth)
            if interrupted is not None and interrupted is blocks[-1] and stack[-1][4] is None:
                current = interrupted
            elif name not in INLINE:
                border()
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in DRAWINGS:
            at = at if tag[3].endswith("/>") else end_of_drawing(page, at)
            continue
        if name in CONTROLS and not has_end(name, page, at):
            # Only the words right after the tag are surely its own.
            at = end if (end := page.find("<", at)) >= 0 else len(page)
            continue
        if name == "a" and stack[-1][4] is None:
            links = int("href" in tag[3].lower() and has_end(name, page, at))
        if name == "br":
            current.parts.append(" ")
        if name in VOID:
            if name == "hr":
                border()
            continue
        if name in ("p", "li") and stack[-1][0] == name:
            close(len(stack) - 1)
        number += 1
        inside = stack[-1]
        outside = outside_article(name, tag[3], inside[2], inside[3])
        interrupted = inside[4] if outside else None
        if name in CONTROLS:
            outside, interrupted = max(outside, BY_NAME), interrupted or current
        if name not in INLINE or outside != inside[2]:
            places[name].append(len(stack))
            stack.append((name, (*inside[1], number) if name in ZONES else inside[1], outside, max(inside[3], HOLDERS.get(name, 0)), interrupted))
            border(name in ("h1", "h2", "h3", "h4", "h5", "h6"))
    if at < len(page):
        current.parts.append(html.unescape(page[at:]))
    for block in blocks:
        block.text = " ".join("".join(block.parts).split())
    return [b for b in blocks if b.text]


def decide(block: Block, least_chars: int = 70, stop_share: float = 0.2, link_share: float = 0.3) -> bool | None:
    """True for main text, False for anything else, None if the block is too
    short or too odd to tell.  With a ``stop_share`` of 0 its sentences tell."""
    if block.outside:
        return False
    chars = len(block.text.replace(" ", ""))
    if block.link_chars > link_share * chars and not (block.article and block.link_chars < 0.8 * chars):
        return False
    words = WORD.findall(block.text.lower())
    stops = sum(w in STOP_WORDS for w in words)
    if len(block.text) >= least_chars and words and stops >= stop_share * len(words) and (stop_share or SENTENCE_END.search(block.text)):
        return True
    return None


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    if not page:
        return ""
    blocks = blocks_of(page)
    first = [decide(b) for b in blocks]
    if True not in first:
        # Perhaps a language whose stop words are not listed: length and links decide.
        first = [decide(b, stop_share=0.0) for b in blocks]
    labels = list(first)
    shared = lambda a, b: sum(x == y for x, y in zip(a.zones, b.zones))
    decided = [i for i, label in enumerate(first) if label is not None]
    before, after, last = [-1] * len(blocks), [-1] * len(blocks), -1
    for i in range(len(blocks)):
        before[i] = last
        last = i if first[i] is not None else last
    last = -1
    for i in range(len(blocks) - 1, -1, -1):
        after[i] = last
        last = i if first[i] is not None else last
    for i, label in enumerate(first):
        if label is not None:
            continue
        near = [j for j in (before[i], after[i]) if j >= 0]
        if blocks[i].article:
            # Within an article element only its own blocks have a say; without any, the element itself decides.
            near = [j for j in near if blocks[j].article and not blocks[j].outside]
            labels[i] = True if not near else None
        if labels[i] is None:
            # Neighbours in the same part of the page come first, then the closer one, then, for a heading, the next.
            best = max(near, key=lambda j: (shared(blocks[i], blocks[j]), -abs(i - j), j > i), default=None)
            labels[i] = bool(decided) and best is not None and bool(first[best])
    return "\n".join(b.text for b, label in zip(blocks, labels) if label)


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row; a null page has no text."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    found = pages.select("page_id", "url", extracted(F.coalesce("html", F.lit(""))).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def main_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return main_texts(spark.read.parquet(f"{tables_dir}/pages.parquet"))
