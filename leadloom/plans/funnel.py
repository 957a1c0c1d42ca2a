"""The message-to-sale funnel, in long format for charting tools."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the first four funnel stages to their source columns in the sends table.
ENGAGEMENT = {
    "sent": "sent",
    "delivered": "delivered",
    "opened": "open_count",
    "clicked": "click_count",
}
STAGES = (*ENGAGEMENT, "lead", "sale")


def engagement_sums() -> list[Column]:
    return [F.sum(source).alias(stage) for stage, source in ENGAGEMENT.items()]


def funnel_sql(keys: Sequence[str], summed: bool = False) -> str:
    """Build SQL that unpivots each `{report}` row by stage, keeping nulls. If `summed`, aggregate by `keys` first.

    Uses SQL so that the same definition can be registered as a catalog view.
    """
    key_list = ", ".join(keys)
    sums = ", ".join(f"sum({stage}) as {stage}" for stage in STAGES)
    source = (
        f"(select {key_list}, {sums} from {{report}} group by {key_list})"
        if summed
        else "{report}"
    )
    stack_args = ", ".join(
        f"'{stage.capitalize()}', {stage}, {order}"
        for order, stage in enumerate(STAGES, start=1)
    )
    return f"select {key_list}, stack({len(STAGES)}, {stack_args}) as (stage, value, stage_order) from {source}"
