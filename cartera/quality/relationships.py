"""Audit null and orphaned foreign keys, whose rows the reports' inner joins silently drop."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit

from cartera.functions.amounts import total
from cartera.sources.inputs import codes
from cartera.sources.literals import literal_rows


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``table.column`` to the same column in ``target``, a table or code list."""

    table: str
    column: str
    target: str

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


FOREIGN_KEYS = (
    ForeignKey("lease", "property_id", "rental_property"),
    ForeignKey("doctor", "unit_id", "unit"),
    ForeignKey("doctor", "position_id", "job_position"),
    ForeignKey("doctor_specialty", "doctor_id", "doctor"),
    ForeignKey("doctor_specialty", "specialty_id", "specialty"),
    ForeignKey("patient", "plan_id", "health_plan"),
    ForeignKey("voucher", "doctor_id", "doctor"),
    ForeignKey("voucher", "patient_id", "patient"),
    ForeignKey("payment", "voucher_id", "voucher"),
    ForeignKey("debtor", "occupation_id", "occupation"),
    ForeignKey("card", "debtor_id", "debtor"),
    ForeignKey("card_transaction", "card_id", "card"),
    ForeignKey("card_transaction", "branch_id", "branch"),
    ForeignKey("installment", "card_id", "card"),
    ForeignKey("installment", "transaction_id", "card_transaction"),
)


def relationship_audit(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count child rows, null rows, orphan rows and distinct orphan values per foreign key.

    All source and target keys are unioned and aggregated by value. This avoids one join per
    foreign key and lets partial aggregation collapse hot keys before the shuffle.
    """
    key_dfs = (
        _union_source_and_target_keys(tables, key, index)
        for index, key in enumerate(foreign_keys)
    )
    value_stats = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("key_number", "value")
        .agg(
            count_if(~col("is_target")).alias("uses"),
            bool_or("is_target").alias("exists"),
        )
    )
    is_null = col("value").isNull()
    is_orphan = ~is_null & ~col("exists")
    counts = value_stats.groupBy("key_number").agg(
        total("uses").alias("child_rows"),
        total("uses", is_null).alias("null_rows"),
        total("uses", is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_values"),
    )
    key_names = literal_rows(
        counts.sparkSession,
        [(index, key.name) for index, key in enumerate(foreign_keys)],
        "key_number INT, child_column STRING",
    )
    return key_names.join(counts, "key_number", "left").drop("key_number").fillna(0)


def _union_source_and_target_keys(
    tables: Mapping[str, DataFrame], key: ForeignKey, key_number: int
) -> DataFrame:
    if key.target in tables:
        target = tables[key.target]
    else:
        target = codes(tables["code_list"], key.target, key.column)
    source_keys = tables[key.table].select(lit(key_number), key.column, lit(False))
    target_keys = target.select(lit(key_number), key.column, lit(True))
    return source_keys.union(target_keys).toDF("key_number", "value", "is_target")
