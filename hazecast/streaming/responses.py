"""Ingest history responses as they land."""

from pyspark.sql import DataFrame

from hazecast.operators.versions import deduplicate_by_key
from hazecast.sources.inputs import FeedPair, StreamingInputs
from hazecast.sources.responses import unpack_responses, filter_unusable_responses
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming.running import Stream
from hazecast.workspace import cached


def response_stream(inputs: StreamingInputs, warehouse: Warehouse) -> Stream:
    """Build a stream that upserts readings from usable responses and quarantines the remaining responses.

    The table resolves versions of a reading by fetch time, so micro-batches never read existing rows, are idempotent
    and can be applied in any order.
    """
    table = warehouse.history_readings

    def process_batch(responses: DataFrame, _batch_id: int) -> None:
        with cached(
            FeedPair.unstacked(responses).each(unpack_responses).stacked()
        ) as unpacked:
            warehouse.quarantined_responses.upsert(filter_unusable_responses(unpacked))
            readings = unpacked.where("dt IS NOT NULL").select(*table.columns)
            table.upsert(deduplicate_by_key(readings, table.key, table.precedence))

    writer = inputs.responses().stacked().writeStream.foreachBatch(process_batch)
    return Stream(inputs.spark, writer, warehouse.stream_folder("responses"))
