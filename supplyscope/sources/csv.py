"""CSV exports: the staging load and the export writer.

Exports are UTF-8 with a header, comma separators and doubled quotes.  Spark's
defaults would damage them without an error: the default escape is a
backslash (quoted names come back mangled), both kinds of empty field read as
NULL, and the writer trims padding.  Every option that matters is therefore
spelled out here.

* An unquoted empty field reads as NULL and a quoted empty field as ''.  This
  needs a ``nullValue`` that never occurs in data: the NUL character.
* Quoted fields may hold line breaks, so ``multiLine`` is on by default.  It
  stops Spark from splitting one file between tasks; exports written as many
  files (as :func:`write_csv_export` does) are still read in parallel.
* A row with too few or too many fields fails the load (``FAILFAST`` with
  every column materialised).
* Any charset Java knows can be named in ``encoding``; legacy ones such as
  ``windows-1251`` need ``spark.sql.legacy.javaCharsets=true``.  Bytes that
  are invalid in the charset become U+FFFD instead of failing the load.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.sources.specs import TableSpec

log = logging.getLogger(__name__)

NULL_SENTINEL = "\u0000"

# About 100 MB of order lines.
ROWS_PER_FILE = 400_000


def read_csv_export(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    delimiter: str = ",",
    encoding: str = "utf-8",
    multiline: bool = True,
) -> DataFrame:
    """Read one export into an all-text DataFrame, columns bound by position.

    The header line is skipped without being checked.  Raises
    ``AnalysisException`` when the path does not exist.
    """
    return (
        spark.read.schema(spec.staging_schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("sep", delimiter)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_SENTINEL)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def try_read_csv_export(spark: SparkSession, path: str, spec: TableSpec, **options) -> DataFrame | None:
    """The export, or None (with a warning) when the file is absent."""
    try:
        return read_csv_export(spark, path, spec, **options)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            log.warning("skip %s: file not found %s", spec.name, path)
            return None
        raise


def write_csv_export(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """Write an export: header, commas, CRLF line ends, doubled quotes,
    padding kept, NULL and '' both as an empty unquoted field.  Values with a
    comma, quote or line break are quoted.  Output is a folder of part files,
    each with its own header, which :func:`read_csv_export` reads back.  A file
    holds at most ``ROWS_PER_FILE`` rows, since one task has to read it whole.
    With ``compression="gzip"`` the files end in ``.csv.gz`` and are read as well."""
    (
        df.select(*[F.col(c).cast("string") for c in df.columns])
        .write.mode(mode)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("compression", compression)
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\r\n")
        .option("encoding", "utf-8")
        .csv(path)
    )
