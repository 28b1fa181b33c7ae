import numpy as np

from cartera.llm.repeats import stack_occurrences, find_duplicate_positions
from cartera.sources.literals import literal_rows
from tests.support import collect_rows


def test_rows_with_same_id_are_ordered_deterministically_on_task_retry(spark):
    def emit_occurrences(batches):
        """Emit the same key for every row, with positions that encode the processing order."""
        for batch in batches:
            marks = batch["mark"].to_numpy()
            ids = batch["doc_id"].to_numpy()
            yield stack_occurrences(
                np.zeros(len(ids)), 100 * marks + np.arange(len(ids)), ids
            )

    def collect_positions(rows):
        df = literal_rows(spark, rows, "doc_id BIGINT, mark BIGINT").coalesce(1)
        return sorted(
            collect_rows(
                find_duplicate_positions(df, emit_occurrences, expected=len(rows))
            )
        )

    rows = [(mark % 2, mark) for mark in range(10)]
    assert collect_positions(rows) == collect_positions(rows[::-1])
