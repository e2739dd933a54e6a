"""Record schemas and table specifications of the migration.

Each copied table is described by a :class:`TableSpec`: the record its source is
bound to, the renames applied on the way to the target, the slice columns (the
unit of copy and audit), the primary key and the target layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Source fact rows: report date (yyyyMMdd as INT), indicator id, row id, value text.
FACT_SOURCE = _schema(
    ("ddate", IntegerType()),
    ("id_pok", IntegerType()),
    ("id_row", StringType()),
    ("val", StringType()),
)

# Stored fact rows: the value column is called sval in the target.
FACT_TARGET = _schema(
    ("ddate", IntegerType()),
    ("id_pok", IntegerType()),
    ("id_row", StringType()),
    ("sval", StringType()),
)

# Classifier rows of the key table, in record order (source and target alike).
KEYS = _schema(
    ("ddate", IntegerType()),
    ("ddate_actual", IntegerType()),
    ("id_row", StringType()),
    ("id_oiv", LongType()),
    ("id_org", LongType()),
    ("id_class_grbs", IntegerType()),
    ("id_gp", IntegerType()),
    ("id_budget", IntegerType()),
    ("id_industry", IntegerType()),
    ("id_territory", IntegerType()),
    ("id_uk", IntegerType()),
    ("id_serv_work", StringType()),
    ("id_msp", IntegerType()),
    ("id_pref", IntegerType()),
    ("id_income_budget", IntegerType()),
    ("id_gu_type", IntegerType()),
)

# One audit row per copied slice, shared by all copied tables.
AUDIT = _schema(
    ("table_name", StringType()),
    ("ddate", IntegerType()),
    ("id_pok", IntegerType()),
    ("id_oiv", LongType()),
    ("row_count", LongType()),
    ("insert_dur_ms", DoubleType()),
)
AUDIT_KEY = ("table_name", "ddate", "id_pok", "id_oiv")



@dataclass(frozen=True)
class TableSpec:
    """How one source table is sliced, keyed, stored and audited.

    ``label`` is the upper-case name written to the audit table.  ``audit_id``
    names the audit column that carries the slice id; the other id column of
    the audit row holds 0.
    """

    label: str
    source_schema: StructType
    renames: tuple[tuple[str, str], ...]
    slice_cols: tuple[str, ...]
    key_cols: tuple[str, ...]
    sort_col: str
    partition_cols: tuple[str, ...]
    audit_id: str
    derived_partitions: tuple[tuple[str, str], ...] = ()

    @property
    def target_schema(self) -> StructType:
        names = dict(self.renames)
        return StructType(
            [StructField(names.get(f.name, f.name), f.dataType, True) for f in self.source_schema.fields]
        )

    @property
    def value_cols(self) -> tuple[str, ...]:
        """Target columns outside the primary key, in record order."""
        return tuple(n for n in self.target_schema.names if n not in self.key_cols)

    @property
    def slice_id(self) -> str:
        return self.slice_cols[-1]


FACTS = TableSpec(
    label="T_DATA",
    source_schema=FACT_SOURCE,
    renames=(("val", "sval"),),
    slice_cols=("ddate", "id_pok"),
    key_cols=("ddate", "id_pok", "id_row"),
    sort_col="id_row",
    partition_cols=("ddate_month",),
    audit_id="id_pok",
    # daily slices are small, so the target is laid out by month of the slice
    # date; rows stay sorted by (ddate, id_pok, id_row) inside the files
    derived_partitions=(("ddate_month", "ddate div 100"),),
)

KEY_TABLE = TableSpec(
    label="T_KEYS",
    source_schema=KEYS,
    renames=(),
    slice_cols=("ddate", "id_oiv"),
    key_cols=("ddate", "id_oiv", "id_row"),
    sort_col="id_row",
    partition_cols=("ddate",),
    audit_id="id_oiv",
)
