"""Removing passages that earlier documents already hold, by windows of three sentences.

Texts are cut at line breaks and at the ends of sentences.  Every three
consecutive sentences of a document make a window, and so does a whole text of
fewer.  A window that occurs again, anywhere, is removed wherever it occurs
after its first place; overlapping windows join into passages of any length.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

WINDOW = 3
#: So many of the most frequent windows are each dealt over ``SPREAD`` tasks.  Any other
#: window has at most a thousandth of all rows.
COMMON = 1000
SPREAD = 64
#: The end of a sentence within a line, for Java's and Python's expressions alike.
SENTENCE_END = r"""[.!?…؟।]["')\]”’»]*(?= )|[。！？]["')\]”’»」』）]*"""
_SENTENCE_END = re.compile(SENTENCE_END)


def sentence_windows(docs: DataFrame) -> DataFrame:
    """``window`` (hash), ``doc_id``, ``text_hash`` and ``place`` of every three consecutive sentences.

    A line break ends a sentence too.  Blank lines do not count, and blanks
    around a sentence do not matter.  ``place`` counts the sentences that are not
    blank.  A text of one or two sentences is one window.
    """
    cut = F.split(F.regexp_replace("text", SENTENCE_END, "$0\n"), "\n", -1)
    sentences = F.filter(F.transform(cut, lambda x: F.trim(x)), lambda x: x != "")
    # explode keeps the split from being repeated for each place that uses its result.
    hashed = docs.where("text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.explode(F.array(F.transform(sentences, lambda x: F.xxhash64(x)))).alias("h")
    )
    windows = F.transform(
        F.slice("h", F.lit(1), F.greatest(F.size("h") - (WINDOW - 1), F.lit(1))),
        lambda first, at: F.xxhash64(first, *(F.get("h", at + k) for k in range(1, WINDOW))),
    )
    return hashed.select("doc_id", "text_hash", F.posexplode(windows).alias("place", "window"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``) as ``doc_id``, ``text``, ``n_lines`` and ``n_removed``.

    Documents come in the order of their ids (null first), equal ids in that of
    their texts' hashes.  A repeat within one document that overlaps its first
    place loses only the sentences beyond it.  Rows equal in id and text are one
    document and lose the same sentences.  A null text becomes an empty one.
    ``n_lines`` counts the text's lines, ``n_removed`` those that lose any sentence.
    """
    windows = sentence_windows(docs)
    place = F.struct("doc_id", "text_hash", "place")
    repeated = (
        windows.groupBy("window")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n"))
        .where("n > 1 and first <> last")
    )
    common = F.broadcast(repeated.orderBy(F.desc("n"), "window").limit(COMMON).select("window", F.lit(True).alias("common")))
    part = F.when(F.col("common"), F.pmod(F.xxhash64("doc_id", "place"), F.lit(SPREAD))).otherwise(0).cast("int")
    parts = F.when(F.col("common"), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    windows = windows.join(common, "window", "left").withColumn("part", part).drop("common")
    repeated = repeated.join(common, "window", "left").select("window", F.explode(parts).alias("part"), "first")
    same_doc = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    later = windows.join(repeated, ["window", "part"]).where(~(same_doc & (F.col("place") == F.col("first.place"))))
    # Sentences that the window's first place holds itself stay.
    start = F.when(same_doc, F.greatest("place", F.col("first.place") + WINDOW)).otherwise(F.col("place"))
    covered = (
        later.select("doc_id", "text_hash", start.alias("start"), (F.col("place") + WINDOW).alias("end"))
        .where("start < end")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "spans")
    )
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("_text_hash"))
    same = (F.col("_text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    cut = arrow_udf(_cut, "text string, n_lines int, n_removed int")
    return rows.join(covered, same, "left").select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the sentences whose places the spans cover; a line that loses all of them goes."""
    found = []
    for text, covered in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        lines = (text or "").split("\n")
        gone = {place for span in covered or () for place in range(span["start"], span["end"])}
        kept, place, n_removed = [], 0, 0
        for line in lines if gone else ():
            left, whole = [], True
            for sentence in _SENTENCE_END.sub("\\g<0>\n", line).split("\n"):
                filled = bool(sentence.strip(" "))
                if filled and place in gone:
                    whole = False
                else:
                    left.append(sentence)
                place += filled
            n_removed += not whole
            rest = line if whole else "".join(left).strip(" ")
            if whole or rest:
                kept.append(rest)
        found.append({"text": "\n".join(kept) if gone else text or "", "n_lines": len(lines), "n_removed": n_removed})
    return pa.array(found, pa.struct([("text", pa.string()), ("n_lines", pa.int32()), ("n_removed", pa.int32())]))
