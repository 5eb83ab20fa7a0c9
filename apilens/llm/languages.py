"""Language identification by cross-parsing.

For each language an automaton of all substrings of a sample of its text
gives the longest match at any point of another text.  Cutting a text into
such matches needs the fewest phrases with the sample of its own language.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from .runtime import byte_slices, held, ragged, ship_library, stored

UNDETERMINED = "und"
#: Letters told apart; 0 stands for all that is no letter, the last one for all other letters.
SYMBOLS = 64
#: Characters parsed in one go; a phrase ends at the end of such a stretch.
STRETCH = 512


def language_samples(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", excerpts: int = 160,
                     length: int = 250) -> dict[str, str]:
    """Sample text per language: up to ``excerpts`` excerpts of ``length`` characters, each from another document.

    Documents are dealt to slots by a hash of their text and each slot keeps
    one, so all documents can be drawn, and only the samples reach the
    driver.  Rows without a language or without a letter are left out.
    """
    place = F.pmod(F.xxhash64(text_col, F.lit("place")), F.greatest(F.length(text_col) - length + 1, F.lit(1)))
    drawn = (labelled.where(F.col(lang_col).isNotNull() & F.regexp_like(text_col, F.lit(r"\p{L}")))
             .select(F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("draw"),
                     F.substring(F.col(text_col), (place + 1).cast("int"), F.lit(length)).alias("excerpt"))
             .groupBy("lang", F.pmod("draw", F.lit(excerpts)).alias("slot")).agg(F.min_by("excerpt", "draw").alias("excerpt")))
    samples: dict[str, list[str]] = {}
    for row in drawn.orderBy("lang", "slot").collect():
        samples.setdefault(row["lang"], []).append(row["excerpt"])
    return {lang: " ".join(parts) for lang, parts in samples.items()}


def substring_automaton(symbols: Sequence[int]) -> np.ndarray:
    """Next state by (state, symbol) of the smallest automaton of all substrings; 0 is the start and also "no match"."""
    steps: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        state = last
        while state >= 0 and symbol not in steps[state]:
            steps[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = steps[state][symbol]
            if longest[state] + 1 != longest[target]:
                copy = len(steps)
                steps.append(dict(steps[target]))
                link.append(link[target])
                longest.append(longest[state] + 1)
                link[target] = copy
                while state >= 0 and steps[state].get(symbol) == target:
                    steps[state][symbol] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
    table = np.zeros((len(steps), SYMBOLS), np.int32)
    for state, following in enumerate(steps):
        table[state, list(following)] = list(following.values())
    return table


class CrossParser:
    """Counts, for each language, the phrases that texts need."""

    def __init__(self, samples: dict[str, str]):
        self.langs = sorted(samples)
        texts = [samples[lang].lower() for lang in self.langs]
        letters = [c for c, _ in Counter(filter(str.isalpha, "".join(texts))).most_common(SYMBOLS - 2)]
        self.symbol = np.fromiter(((SYMBOLS - 1) * chr(c).isalpha() for c in range(0x110000)), np.uint8, 0x110000)
        self.symbol[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        tables = [substring_automaton(self.symbol[[ord(c) for c in t]].tolist()) for t in texts]
        first = np.cumsum([0] + [len(t) for t in tables])[:-1]
        # States of all languages in one table, as offsets of their rows.
        self.start = (first * SYMBOLS).astype(np.int32)[:, None]
        self.next = np.concatenate(tables)
        for begin, end in zip(first, [*first[1:], len(self.next)]):
            self.next[begin:end] += begin
        self.next *= SYMBOLS
        self.next = self.next.reshape(-1)
        self.bits = np.log2([max(2, len(t)) for t in texts])[:, None]

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """Phrases by (language, text); ``texts`` must hold no null."""
        lowered = pc.utf8_lower(texts)
        lengths = pc.utf8_length(lowered).to_numpy().astype(np.int64)
        symbols = self.symbol[np.frombuffer("".join(lowered.to_pylist()).encode("utf-32-le"), np.uint32)]
        pieces = -(-lengths // STRETCH)
        owner = np.repeat(np.arange(len(lengths)), pieces)
        nth = ragged(np.zeros(len(pieces), np.int64), pieces)
        start = (np.cumsum(lengths) - lengths)[owner] + nth * STRETCH
        size = np.minimum(lengths[owner] - nth * STRETCH, STRETCH)
        order = np.argsort(-size, kind="stable")  # those that end first stand last
        start, owner, active = start[order], owner[order], np.searchsorted(-size[order], -np.arange(STRETCH), side="left")
        state = np.repeat(self.start, len(start), axis=1)
        count = np.ones(state.shape, np.int32)
        for step, n in enumerate(active):
            if not n:
                break
            symbol = symbols[start[:n] + step]
            following = self.next[state[:, :n] + symbol]
            ended = following == self.start
            count[:, :n] += ended
            state[:, :n] = np.where(ended, self.next[self.start + symbol], following)
        return np.stack([np.bincount(owner, c, len(lengths)) for c in count])

    def best(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        """(language, score, phrases) of each text: the score is what it saves against the next best language."""
        phrases = self.phrases(texts)
        cost = phrases * self.bits
        order = np.argsort(cost, axis=0, kind="stable")
        best = np.take_along_axis(cost, order[:1], 0)[0]
        second = np.take_along_axis(cost, order[1:2], 0)[0] if len(self.langs) > 1 else np.full(len(best), np.inf)
        return (pa.array([self.langs[i] for i in order[0]]), pa.array(1 - best / np.maximum(second, 1e-9)),
                pa.array(np.take_along_axis(phrases, order[:1], 0)[0].astype(float)))


def identify_languages(docs: DataFrame, samples: dict[str, str], text_col: str = "text",
                       columns: Sequence[str] | None = None) -> DataFrame:
    """``docs`` (or its ``columns``) with lang_pred, score and phrases for each whole text.

    ``lang_pred`` is one of the languages of ``samples``, or ``und`` where the
    text is null or has no letter or there are no samples; score and phrases are then 0.
    ``phrases`` counts those that the text needs in that language.
    Scores go from 0 (a tie, which the first language in alphabetical order
    wins) to 1.  Repeated rows and nulls elsewhere keep their rows; an empty
    table gives an empty result.  Columns of ``docs`` named like a result
    column are replaced.
    """
    ship_library(docs.sparkSession)
    key = hashlib.sha256(repr(sorted(samples.items())).encode()).hexdigest()
    kept = [c for c in columns or docs.columns if c.lower() not in ("lang_pred", "score", "phrases")]
    schema = StructType([*docs.select(*kept).schema, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("phrases", DoubleType())])

    own = text_col in kept  # then the text need not be sent twice

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = held(("languages", key), lambda: CrossParser(samples)) if samples else None
        for batch in batches:
            for row, texts in byte_slices(batch.column(kept.index(text_col) if own else len(kept)), 4_000_000):
                lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
                if parser:
                    lang, score, phrases = parser.best(pc.fill_null(texts, ""))
                    lang = pc.if_else(lettered, lang, UNDETERMINED)
                    score, phrases = pc.if_else(lettered, score, 0.0), pc.if_else(lettered, phrases, 0.0)
                else:
                    lang, score, phrases = pa.array([UNDETERMINED] * len(texts)), *[pa.array([0.0] * len(texts))] * 2
                yield pa.RecordBatch.from_arrays([*(c.slice(row, len(texts)) for c in batch.columns[:len(kept)]), lang, score, phrases],
                                                 names=schema.names)

    return docs.select(*kept, *([] if own else [F.col(text_col).alias("_text_to_parse")])).mapInArrow(identify, schema)


#: Characters of sample that a language needs before its labels are doubted; a text may need so many times the phrases usual in its language.
ENOUGH, FOREIGN = 5000, 2.0
#: A label is wrong where the best language saves this share of any other's phrases, and so many phrases.
CLEAR, CLEAR_PHRASES = 0.2, 5
#: Phrases more than usual that say nothing, as in short texts.
SLACK = 3


def settle_languages(docs: DataFrame, held_out: Column, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``docs`` in a known language, with missing and clearly wrong labels replaced by the language that the text is in.

    Languages are learned from the labelled documents that are not
    ``held_out``, from as much text as there is; those that are tell how many
    phrases a character usually takes.  Texts without a letter go, and so do
    those that need far more phrases than usual in their best language: noise,
    and languages without a sample.  Where nothing tells what is usual, texts
    stay.  So do documents labelled with a language of little sample, with their labels.
    Texts are given such a language only where no other has more sample: its phrases
    look cheap, so it would win noise.  An unlabelled text gets a language if any is known.
    """
    samples = language_samples(docs.where(~held_out), lang_col, text_col)
    enough = {k: v for k, v in samples.items() if len(v) >= ENOUGH}
    judged = F.col(lang_col).isNull() | F.col(lang_col).isin([*enough])
    found = stored(identify_languages(docs, enough or samples, text_col), "languages")
    usual = stored(found.where(held_out & (F.col(lang_col) == F.col("lang_pred"))).groupBy("lang_pred")
                   .agg(F.percentile_approx(F.col("phrases") / F.length(text_col), 0.5).alias("usual")), "usual-phrases")
    most = F.lit(FOREIGN) * F.col("usual") * F.length(text_col) + SLACK
    clear = (F.col("score") >= CLEAR) & (F.col("phrases") * F.col("score") >= CLEAR_PHRASES * (1 - F.col("score")))
    lettered = F.regexp_like(text_col, F.lit(r"\p{L}"))
    known = F.nullif("lang_pred", F.lit(UNDETERMINED))
    # One row per language.
    return (found.where(lettered).join(F.broadcast(usual), "lang_pred", "left")
            .where(~judged | F.col("usual").isNull() | (F.col("phrases") <= most))
            .withColumn(lang_col, F.when(F.col(lang_col).isNull() | (judged & clear), known).otherwise(F.col(lang_col)))
            .select(*docs.columns))
