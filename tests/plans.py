"""Reading physical plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_explain_output(table: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as text:
        table.explain()
    return text.getvalue()


def shuffle_partition_counts(plan: str) -> list[int]:
    """The number of tasks after each shuffle of a plan, from the scans upwards."""
    return [
        int(count) for count in re.findall(r"Exchange \w+\(.*, (\d+)\), [A-Z]", plan)
    ][::-1]
