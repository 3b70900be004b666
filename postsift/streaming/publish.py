"""Incrementally publish daily files to a topic."""

from postsift.operators.messages import encode_messages
from postsift.sources.feed_files import FeedFiles, small_file_settings
from postsift.sources.topics import Topic
from postsift.streaming.runs import RunSummary, run_available_now


def publish_new_files(
    files: FeedFiles, topic: Topic, checkpoint_path: str
) -> RunSummary:
    """Publish the records from files added since the last run, regardless of file date.

    A ``FileTopic`` receives each message exactly once and must have no other writer. The summary's
    ``rows_read`` counts files.
    """
    with small_file_settings(files.spark):
        return run_available_now(
            files.spark,
            topic.stream_writer(encode_messages(files.record_stream())),
            checkpoint_path,
        )
