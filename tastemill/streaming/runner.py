"""Start a streaming query and wait for it to terminate."""

from pyspark.sql.streaming import DataStreamWriter

from tastemill.sources.folders import Location

FILES_PER_BATCH = 1000
PROGRESS = "progress"


def run_stream(writer: DataStreamWriter, job_folder: Location, follow: bool) -> None:
    """Process the input available since the last checkpoint or, with ``follow``, run until stopped."""
    writer = writer.option("checkpointLocation", (job_folder / PROGRESS).path)
    query = (writer if follow else writer.trigger(availableNow=True)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
