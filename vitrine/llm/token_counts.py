"""Token counts of texts without tokenizing each text.

The tokenizer never joins characters across the beginning of a word, so a
text's tokens are those of its pre-tokens: words with the spaces before them,
and line ends. Each distinct pre-token of the corpus is tokenized once. The
commonest counts go to every executor as a table of bounded size; the rest are
joined to the frequencies in each document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vitrine.session import work_area

# a pre-token is common if it makes up this share of all, so no more than 4 million can be
COMMON_SHARE = 1 / 4_000_000
FLUSH = 400_000
_PRE_TOKEN = re.compile("\n|[ ▁]*[^ ▁\n]+|[ ▁]+")


@cache
def load_tokenizer(path: str) -> SentencePieceProcessor:
    """The tokenizer of a model file, if it never joins across a word's beginning or a line end."""
    tokenizer = SentencePieceProcessor(model_file=path)
    pieces = map(tokenizer.id_to_piece, range(tokenizer.get_piece_size()))
    if any("▁" in p.lstrip("▁") or "\n" in p for p in pieces) or len(tokenizer.encode("a  b\n")) != len(tokenizer.encode("a  b")) + 1:
        raise ValueError(f"{path} has pieces that span words, or changes white space")
    return tokenizer


def pre_tokens(text: str | None) -> list[str]:
    """The pre-tokens of a text, with the space that the tokenizer puts first; none for null and empty texts."""
    return _PRE_TOKEN.findall(" " + text) if text else []


def count_pieces(tokenizer: SentencePieceProcessor, tokens: list[str]) -> list[int]:
    """Number of pieces of each pre-token, taken after a line end so that no space is added to it."""
    before = len(tokenizer.encode("\n"))
    return [len(ids) - before for ids in tokenizer.encode(["\n" + t for t in tokens], num_threads=1)] if tokens else []


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(pre_tokens(text))
            if len(counts) > FLUSH:
                yield pd.DataFrame({"token": list(counts), "n": list(counts.values())})
                counts.clear()
    yield pd.DataFrame({"token": pd.Series(list(counts), dtype=object), "n": pd.Series(list(counts.values()), dtype="int64")})


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``tokenizer_path`` names a SentencePiece model that every executor can
    read. Null and empty texts have no bytes and no tokens; repeated rows stay
    repeated. Columns other than ``doc_id`` and ``text`` aren't read.
    """
    spark = documents.sparkSession

    def pieces(tokens: pd.Series) -> pd.Series:
        return pd.Series(count_pieces(load_tokenizer(tokenizer_path), tokens.tolist()), dtype="int32")

    counted = documents.select("text").mapInPandas(_frequencies, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    folder = work_area(spark, "pieces")
    counted.withColumn("pieces", F.pandas_udf(pieces, "int")("token")).write.parquet(folder)
    counted = spark.read.parquet(folder)
    total = counted.agg(F.sum("n")).first()[0] or 0
    common = counted.where(F.col("n") > total * COMMON_SHARE).select("token", "pieces").toPandas()
    known = spark.sparkContext.broadcast(dict(zip(common["token"], common["pieces"].tolist(), strict=True)))

    def split(texts: pd.Series) -> pd.DataFrame:
        sums, rest = [], []
        for text in texts:
            total, others = 0, []
            for token, n in Counter(pre_tokens(text)).items():
                if (size := known.value.get(token)) is None:
                    others.append((token, n))
                else:
                    total += n * size
            sums.append(total)
            rest.append(others)
        return pd.DataFrame({"total": sums, "others": rest})

    parts = (
        documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("s", F.pandas_udf(split, "total long, others array<struct<token:string,n:long>>")("text"))
        # the sum so far goes along under a token of its own, which no pre-token equals
        .select("row", "doc_id", "n_bytes", F.inline(F.array_append("s.others", F.struct(F.concat(F.lit("\n"), "row").alias("token"), F.col("s.total").alias("n")))))
    )
    return (
        parts.join(counted.select("token", "pieces"), "token", "left")
        .groupBy("row", "doc_id", "n_bytes")
        .agg(F.sum(F.col("n") * F.coalesce("pieces", F.lit(1))).alias("n_tokens"))
        .drop("row")
    )
