"""Language of a text, word by word.

Each word is scored in every language by its letter trigrams. The scripts a
language is written in narrow the candidates, then a Viterbi pass with a
penalty for switching languages labels the spans of mixed text. How probable
its trigrams are in the languages found tells text from gibberish.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import grams
from tidemark.llm.staging import even_sample

UNDETERMINED = "und"
BITS = 16
_EXCLUDED = -1e4


@dataclass
class LanguageModel:
    """Trigram log-probabilities and scripts of each language."""

    languages: list[str]
    weights: np.ndarray  # (2**BITS, languages), each row less its mean
    means: np.ndarray  # (2**BITS,): those means, against trigrams that are all as frequent
    writes: np.ndarray  # (scripts, languages): whether the language uses the script


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    trigrams: dict[str, np.ndarray] = {}
    used: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            codes = grams.letters(text)
            packed, _ = grams.squeezed(codes)
            buckets = grams.gram_buckets(packed, (3,), BITS)[0]
            trigrams.setdefault(lang, np.zeros(1 << BITS, np.int64))
            trigrams[lang] += np.bincount(buckets, minlength=1 << BITS)
            used.setdefault(lang, np.zeros(len(grams.SCRIPT_NAMES), np.int64))
            used[lang] += np.bincount(
                grams.scripts(codes[codes != 0]), minlength=len(grams.SCRIPT_NAMES)
            )
    for kind, counts in (("gram", trigrams), ("script", used)):
        for lang, found in counts.items():
            at = np.flatnonzero(found)
            yield pd.DataFrame({"kind": kind, "lang": lang, "slot": at, "n": found[at]})


def fit_languages(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    sample_rows: int = 12_000,
    min_script_share: float = 0.01,
) -> LanguageModel:
    """Learn from about ``sample_rows`` documents, chosen by a hash of ``key``.

    The languages share that number evenly, so a rare one is learned however
    many documents the others have; what it does not need goes to the others.
    Rows without text or language are left out. A language counts as written
    in a script that makes up ``min_script_share`` of its letters. With no
    row to learn from, every text is undetermined.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sample = even_sample(known, F.col(lang), F.col(key), sample_rows)
    counts = (
        sample.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
        .mapInPandas(_count, "kind string, lang string, slot long, n long")
        .groupBy("kind", "lang", "slot")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    number = counts["lang"].map({name: i for i, name in enumerate(languages)})

    def table(kind: str, rows: int) -> np.ndarray:
        part = counts["kind"] == kind
        out = np.zeros((rows, max(1, len(languages))))
        out[counts["slot"][part], number[part].astype(int)] = counts["n"][part]
        return out

    seen = table("gram", 1 << BITS)
    chance = 0.99 * seen / np.maximum(seen.sum(0), 1) + 0.01 / (1 << BITS)
    weights = np.log(chance * (1 << BITS))
    means = weights.mean(1)
    weights -= means[:, None]
    used = table("script", len(grams.SCRIPT_NAMES))
    writes = used >= min_script_share * np.maximum(used.sum(0), 1)
    return LanguageModel(languages, weights.astype(np.float32), means.astype(np.float32), writes)


def switching_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Best language per word when each switch between words costs ``penalty``.

    If no stretch of words favours another language over the best overall one
    by more than half the penalty, no switch can pay and the search is skipped.
    """
    best = int(np.argmax(scores.sum(0)))
    lead = np.zeros((len(scores) + 1, scores.shape[1]))
    np.cumsum(scores - scores[:, best : best + 1], axis=0, out=lead[1:])
    if (lead - np.minimum.accumulate(lead, axis=0)).max() <= penalty / 2:
        return np.full(len(scores), best)
    value = scores[0].tolist()
    came: list[list[int]] = []
    stay = list(range(len(value)))
    for row in scores[1:].tolist():
        top = max(value)
        source = value.index(top)
        top -= penalty
        came.append([source if top > v else i for i, v in zip(stay, value)])
        value = [(top if top > v else v) + s for v, s in zip(value, row)]
    path = [value.index(max(value))]
    for back in reversed(came):
        path.append(back[path[-1]])
    return np.array(path[::-1])


def label_words(
    text: str | None, model: LanguageModel, penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """First index, end index and language number of each word of ``text``, and how well they fit.

    Words in a script that no language is written in have the number after the
    last language's. The fit is the mean of the other words' trigram scores.
    """
    codes = grams.letters(text or "")
    packed, at = grams.squeezed(codes)
    gaps = np.flatnonzero(packed == 0)
    if len(gaps) < 2 or not model.languages:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, int), 0.0
    first, last = at[gaps[:-1] + 1], at[gaps[1:] - 1]
    buckets = grams.gram_buckets(packed, (3,), BITS)[0]
    scores = np.add.reduceat(model.weights[buckets], gaps[:-1], axis=0)
    allowed = model.writes[grams.scripts(packed[gaps[:-1] + 1])]
    known = allowed.any(1)
    path = switching_path(np.where(known[:, None], np.where(allowed, scores, _EXCLUDED), 0), penalty)
    fits = scores[np.arange(len(path)), path] + np.add.reduceat(model.means[buckets], gaps[:-1])
    sizes = np.diff(np.append(gaps[:-1], len(buckets)))
    fit = float(fits[known].sum() / max(1, sizes[known].sum()))
    return first, last + 1, np.where(known, path, len(model.languages)), fit


def language_of(text: Column, model: LanguageModel, penalty: float = 20.0) -> Column:
    """Struct of the main language, its share of the letters, the text's fit, and the labelled spans.

    ``lang`` covers the most letters of the text (the first by name on a tie).
    Letters of a script that no language is written in are ``und``. If they are
    the most, or the text is null or has no letters, so is ``lang``, with share
    0. ``nearest`` is then the learned language that covers most of the other
    letters, if the text has letters at all. ``fit`` is the mean log-probability of the other letters' trigrams in
    their language, above 0 if they are likelier there than letters at random.
    """
    names = [*model.languages, UNDETERMINED]

    @F.pandas_udf("lang string, nearest string, share double, fit double, spans array<struct<first:int,last:int,lang:string>>")
    def label(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            first, end, path, fit = label_words(value, model, penalty)
            if not len(path):
                rows.append((UNDETERMINED, UNDETERMINED, 0.0, 0.0, []))
                continue
            size = np.bincount(path, weights=end - first, minlength=len(names))
            cuts = np.flatnonzero(np.diff(path)) + 1
            spans = [
                {"first": int(first[a]), "last": int(end[b - 1]), "lang": names[path[a]]}
                for a, b in zip([0, *cuts], [*cuts, len(path)])
            ]
            main = int(np.argmax(size))
            share = float(size[main] / size.sum()) if main < len(model.languages) else 0.0
            rows.append((names[main], names[int(np.argmax(size[:-1]))], share, fit, spans))
        return pd.DataFrame(rows, columns=["lang", "nearest", "share", "fit", "spans"])

    return label(text)


def keep_known_language(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_share: float = 0.5, min_fit: float = 0.0
) -> DataFrame:
    """Documents written in a learned language.

    One language must cover at least ``min_share`` of the letters, and the
    text's fit must exceed ``min_fit``. Texts that the model has not seen have
    a fit well above 0 in their own language; gibberish and other languages in
    the same script lie below.
    """
    found = language_of(F.col(text), model)
    return docs.where((found["share"] >= min_share) & (found["fit"] > min_fit))
