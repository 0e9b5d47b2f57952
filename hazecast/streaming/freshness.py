"""Monitor the freshness of the live feeds."""

from hazecast.operators.feed_health import compute_delivery_totals
from hazecast.sources.inputs import StreamingInputs
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming.running import Stream


def freshness_stream(inputs: StreamingInputs, warehouse: Warehouse) -> Stream:
    """Build a stream that upserts running delivery totals as they change, with one state row per feed and location."""
    totals_writer = compute_delivery_totals(inputs.readings()).writeStream.outputMode(
        "update"
    )
    writer = totals_writer.foreachBatch(
        lambda batch_df, _batch_id: warehouse.feed_deliveries.upsert(batch_df)
    )
    return Stream(inputs.spark, writer, warehouse.stream_folder("freshness"))
