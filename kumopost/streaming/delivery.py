"""Stream offers and receipts to track each message's delivery state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kumopost.operators.delivery import ACCEPTANCE_TIMES, DELIVERED_AT, OFFER_KEY
from kumopost.sources.outputs import output_table
from kumopost.sources.tables import stream_table
from kumopost.sources.workspace import resolve_output_dir
from kumopost.streaming.runner import catch_up


def stream_delivery_status(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the `delivery_status` table, which marks each offer as `waiting`, `failed` or `delivered`.

    A receipt that arrives before its offer is buffered in the same table with a null `job` until the offer arrives.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    status_table = output_table(spark, output_dir, "delivery_status")
    offers = stream_table(spark, data_dir, "outbox_log", files_per_batch).selectExpr(
        *OFFER_KEY, "job", "false AS attempted"
    )
    receipts = stream_table(spark, data_dir, "receipts", files_per_batch).selectExpr(
        *OFFER_KEY,
        "true AS attempted",
        *(f"{expr} AS {name}" for name, expr in ACCEPTANCE_TIMES.items()),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        status_table.update(batch_df, _merge_delivery_status)

    catch_up(
        offers.unionByName(receipts, allowMissingColumns=True),
        process_batch,
        output_dir,
        "delivery_status",
    )
    return (
        status_table.read()
        .filter("job IS NOT NULL")
        .select(*OFFER_KEY, "job", "state", "delivered_at")
    )


def _merge_delivery_status(stored: DataFrame, events: DataFrame) -> DataFrame:
    acceptance_exprs = (f"min({name}) AS {name}" for name in ACCEPTANCE_TIMES)
    agg_exprs = [
        "max(job) AS job",
        "bool_or(attempted) AS attempted",
        *acceptance_exprs,
    ]
    state_expr = f"CASE WHEN {DELIVERED_AT} IS NOT NULL THEN 'delivered' WHEN attempted THEN 'failed' ELSE 'waiting' END"
    return (
        stored.select(*events.columns)
        .union(events)
        .groupBy(*OFFER_KEY)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*",
            f"IF(job IS NULL, NULL, {state_expr}) AS state",
            f"{DELIVERED_AT} AS delivered_at",
        )
    )
