"""Tell the language of texts by how well sample text of each language compresses them.

A text is compressed once with each language's sample as a Zstandard
dictionary. The dictionary that makes it smallest shares most with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents from which a language's sample is taken, and the most
#: that one of them gives to it.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARACTERS = 600
#: Texts are compressed in blocks of so many bytes, so that the dictionary, not
#: the text before, decides the size throughout a long text.
BLOCK_BYTES = 4096
#: The best language must save this share of the runner-up's size to be accepted.
MARGIN = 0.005
#: A margin of this share or more gives a score of 1.
CLEAR_MARGIN = 0.1
UNDETERMINED = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> str:
    """The text in lower case, with one space for all that isn't a letter."""
    return _NO_LETTERS.sub(" ", text.lower())


def language_samples(labelled: DataFrame) -> dict[str, bytes]:
    """Sample text of each language in ``labelled`` (``doc_id``, ``text``, ``lang``).

    At most ``SAMPLE_DOCUMENTS`` documents of a language, those whose hashed
    ``doc_id`` is smallest, give ``SAMPLE_CHARACTERS`` characters each, from a
    place anywhere in the text, as many texts open with the same words.
    Rows with a null text or language are left out. Languages come in order of
    their number of documents, the most frequent first.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    # Draws a third more than wanted, by chance; the sorted slice takes what is wanted.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, SAMPLE_DOCUMENTS * 4 / 3 / n)])
    drawn = F.abs(F.xxhash64("doc_id") % 1_000_000) < 1_000_000 * share[F.col("lang")]
    # Another hash than the one that draws documents, whose remainders are alike for all drawn ones.
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1)
    part = F.struct(F.xxhash64("doc_id").alias("place"),
                    F.substring("text", start.cast("int") + 1, SAMPLE_CHARACTERS).alias("text"))
    rows = (known.where(drawn).groupBy("lang")
            .agg(F.slice(F.sort_array(F.collect_list(part)), 1, SAMPLE_DOCUMENTS)["text"].alias("texts")).collect())
    return {row["lang"]: letters_only("\n".join(row["texts"])).encode()
            for row in sorted(rows, key=lambda row: (-counts[row["lang"]], row["lang"]))}


class CompressionClassifier:
    """Sizes of a text under each language's dictionary."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = list(samples)
        self._compressors = []
        for language in self.languages:
            dictionary = zstandard.ZstdCompressionDict(samples[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            parameters = zstandard.ZstdCompressionParameters.from_level(
                3, source_size=BLOCK_BYTES, dict_size=len(samples[language]), write_content_size=False)
            dictionary.precompute_compress(compression_params=parameters)
            self._compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language of the whole text, and by what share its size is below the runner-up's."""
        letters = letters_only(text or "")
        # Fractions and superscripts are left, but they aren't letters.
        if not self.languages or not any(map(str.isalpha, letters)):
            return UNDETERMINED, 0.0
        data = letters.encode("utf-8", "replace")
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = [sum(len(c.compress(block)) for block in blocks) for c in self._compressors]
        best, *others = sorted(range(len(sizes)), key=sizes.__getitem__)
        return self.languages[best], 1 - sizes[best] / sizes[others[0]] if others else 1.0


def identify_language(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to each row of ``docs``.

    Only ``text`` is looked at. A text that is null or has no letter is ``und``
    with score 0. ``accepted`` is false for those and where the two best
    languages lie within ``MARGIN`` of each other. Columns of these names are
    replaced. Ties go to the language named first in ``samples``.
    """

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = CompressionClassifier(samples)
        for texts in batches:
            yield pd.DataFrame([classifier.classify(text) for text in texts], columns=["language", "margin"])

    predicted = F.pandas_udf(predict, "language string, margin double").asNondeterministic()
    return (docs.drop("lang_pred", "score", "accepted").withColumn("_guess", predicted("text"))
            .withColumns({"lang_pred": F.col("_guess.language"),
                          "score": F.least(F.col("_guess.margin") / CLEAR_MARGIN, F.lit(1.0)),
                          "accepted": (F.col("_guess.language") != UNDETERMINED)
                          & (F.col("_guess.margin") >= MARGIN)}).drop("_guess"))
