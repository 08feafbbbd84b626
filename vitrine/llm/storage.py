"""Keys of documents, and intermediate results in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import checkpoint_root

# columns that tell documents apart while they are joined, named so that no input has them
ID_KEY, TEXT_KEY = "__id_key", "__text_key"
# stands for a null id, so that ids join by equality; no document has this id
NO_ID = (1 << 63) - 1


def id_key() -> Column:
    """The id of a document, with ``NO_ID`` for null."""
    return F.coalesce("doc_id", F.lit(NO_ID))


def keep(frame: DataFrame) -> DataFrame:
    """Compute once and write to the session's checkpoint folder, so that a lost executor loses nothing."""
    context, root = frame.sparkSession.sparkContext, checkpoint_root(frame.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return frame.checkpoint()
