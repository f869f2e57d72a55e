"""Staging specifications of the five procurement exports.

Every staged column is nullable text, bound by position in the order below.
The rule says how the cleansed table treats it:

* ``raw``      kept exactly as staged (business keys and references)
* ``clean``    leading and trailing U+0020 removed, then '' becomes NULL
* ``date``     strict ISO ``YYYY-MM-DD``
* ``int``      strict 32-bit integer
* ``decimal``  strict exact number with at most two decimals
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[tuple[str, str], ...]
    version: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def rule(self, column: str) -> str:
        return dict(self.columns)[column]

    def typed_columns(self) -> list[tuple[str, str]]:
        return [(c, r) for c, r in self.columns if r in ("date", "int", "decimal")]

    @property
    def staging_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.column_names])


SUPPLIERS = TableSpec(
    name="suppliers",
    key="supplier_id",
    version="updated_at",
    columns=(
        ("supplier_id", "raw"),
        ("supplier_name", "clean"),
        ("inn", "clean"),
        ("kpp", "clean"),
        ("ogrn", "clean"),
        ("region", "clean"),
        ("city", "clean"),
        ("status", "clean"),
        ("payment_terms", "clean"),
        ("created_at", "date"),
        ("updated_at", "date"),
    ),
)

DEPARTMENTS = TableSpec(
    name="departments",
    key="dept_id",
    columns=(
        ("dept_id", "raw"),
        ("dept_name", "clean"),
        ("plant", "clean"),
        ("cost_center", "clean"),
        ("manager", "clean"),
        ("status", "clean"),
    ),
)

CONTRACTS = TableSpec(
    name="contracts",
    key="contract_id",
    columns=(
        ("contract_id", "raw"),
        ("supplier_id", "raw"),
        ("contract_no", "clean"),
        ("category", "clean"),
        ("currency", "clean"),
        ("agreed_lead_time_days", "int"),
        ("payment_terms", "clean"),
        ("start_date", "date"),
        ("end_date", "date"),
        ("status", "clean"),
    ),
)

PO_LINES = TableSpec(
    name="po_lines",
    key="po_line_id",
    columns=(
        ("po_id", "raw"),
        ("po_line_id", "raw"),
        ("po_date", "date"),
        ("supplier_id", "raw"),
        ("contract_id", "clean"),
        ("dept_id", "raw"),
        ("site", "clean"),
        ("buyer", "clean"),
        ("item_id", "clean"),
        ("item_name", "clean"),
        ("category", "clean"),
        ("uom", "clean"),
        ("qty_ordered", "int"),
        ("unit_price", "decimal"),
        ("amount", "decimal"),
        ("requested_delivery_date", "date"),
        ("promised_delivery_date", "date"),
        ("po_status", "clean"),
    ),
)

RECEIPTS = TableSpec(
    name="receipts_qc",
    key="receipt_id",
    columns=(
        ("receipt_id", "raw"),
        ("po_id", "raw"),
        ("po_line_id", "raw"),
        ("receipt_date", "date"),
        ("warehouse", "clean"),
        ("qty_received", "int"),
        ("qty_accepted", "int"),
        ("qty_rejected", "int"),
        ("reject_reason", "clean"),
    ),
)

# Load order of the exports, as the staging job processes them.
ALL_SPECS: tuple[TableSpec, ...] = (SUPPLIERS, CONTRACTS, DEPARTMENTS, PO_LINES, RECEIPTS)
SPECS_BY_NAME: dict[str, TableSpec] = {s.name: s for s in ALL_SPECS}

# Status values and labels the logic tests.
ACTIVE_CONTRACT_STATUS = "Действует"
BLOCKED_SUPPLIER_STATUS = "Заблокирован"
CANCELLED_LINE_STATUS = "Отменён"
UNSPECIFIED_REASON = "НЕ УКАЗАНО"
FLAG_NO_CONTRACT = "no_contract"
FLAG_IN_CONTRACT = "in_contract"
FLAG_EXPIRED = "expired"
