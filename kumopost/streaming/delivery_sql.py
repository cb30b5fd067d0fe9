"""DuckDB reference SQL for the delivery status stream's output after all input is processed."""

from kumopost.plans.ledger_sql import ATTEMPTS

STREAM_DELIVERY_STATUS = f"""
SELECT run_id, message_id, job,
       if(bool_or(accepted), 'delivered', if(count(attempted_at) > 0, 'failed', 'waiting')) AS state,
       min(attempted_at) FILTER (accepted) AS delivered_at
FROM ({ATTEMPTS}) GROUP BY ALL
"""
