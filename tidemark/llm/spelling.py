"""Spelling variants: words of a corpus that are one edit apart.

Each word is reduced to a few symbols, and all words one edit away from the
reduced word are generated. That is a short list, since few symbols leave few
replacements. Joined with the reduced vocabulary it holds every true variant;
the original spellings then decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import staged

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column) -> Column:
    """Runs of Latin letters in ``text``, with A to Z in lower case; null for null."""
    return F.regexp_extract_all(F.translate(text, _CAPITALS, _CAPITALS.lower()), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def count_words(words: DataFrame, word: str = "word", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) for words of at least ``min_length`` characters that occur ``min_count`` times or more."""
    found = words.select(F.col(word).alias("word")).where(F.length("word") >= min_length)
    return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _places(word: Column) -> Column:
    """1 to the length of ``word``; nothing for an empty one."""
    return F.slice(F.sequence(F.lit(0), F.length(word)), F.lit(2), F.length(word))


def _reduced(word: Column, symbols: int) -> Column:
    """``word`` with each character hashed to one of ``symbols`` letters."""
    letters = F.transform(
        _places(word), lambda at: F.char(F.lit(48) + F.ascii(F.substr(word, at, F.lit(1))) % symbols)
    )
    return F.array_join(letters, "")


def _neighbourhood(reduced: Column, symbols: int) -> Column:
    """``reduced`` itself, then all words one edit away from it.

    A link is looked up from one of its two words only: an insertion is a
    deletion in the other word, and a replacement by a lower symbol is one by
    a higher symbol there, so neither is generated twice.
    """
    places = _places(reduced)

    def around(at: Column, put: Column) -> Column:
        return F.concat(F.substr(reduced, F.lit(1), at - 1), put, F.substr(reduced, at + 1))

    alphabet = F.array(*[F.lit(chr(48 + i)) for i in range(symbols)])
    deleted = F.transform(places, lambda at: around(at, F.lit("")))
    replaced = F.transform(
        places,
        lambda at: F.transform(
            F.filter(alphabet, lambda put: put > F.substr(reduced, at, F.lit(1))), lambda put: around(at, put)
        ),
    )
    return F.array_distinct(F.concat(F.array(reduced), deleted, F.flatten(replaced)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of ``words`` that one inserted, deleted or replaced character sets apart.

    ``words`` holds distinct words that are not null, with their counts. Each
    pair comes in both directions. The number of symbols follows the size of
    the vocabulary, so that reduced words stay about as rare in a large one; it
    changes the cost only, never the result.
    """
    symbols = min(64, max(4, round(words.count() ** (1 / 6))))
    reduced = words.select("word", "n", _reduced(F.col("word"), symbols).alias("reduced"))
    keys = reduced.select(
        "word", "n", F.posexplode(F.transform(_neighbourhood(F.col("reduced"), symbols), lambda k: F.xxhash64(k)))
    ).withColumnsRenamed({"pos": "edit", "col": "key"})
    vocabulary = reduced.select(
        F.xxhash64("reduced").alias("key"), F.col("word").alias("near"), F.col("n").alias("near_n")
    )
    # Words that reduce alike find each other from both sides; one is enough.
    pairs = keys.join(vocabulary, "key").where(
        ((F.col("edit") > 0) | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1)
    )
    both = F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def follow(links: DataFrame) -> DataFrame:
    """(word, root): where each word of ``links`` (word, form) ends up when forms are followed to the last.

    The links must not form a circle. Every round doubles the steps taken, so
    the rounds grow with the logarithm of the longest chain.
    """
    current = staged(links.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(current.join(ahead, "root", "left").select("word", "root", "next"), "spelling-roots")
        if moved.where("next is not null").isEmpty():
            return current
        current = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Each word with its commoner spelling.

    ``words`` holds distinct words that are not null with their counts ``n``.
    ``n_near`` counts the words one edit away. ``form`` is the most frequent of
    them (of equals the first in code-point order) if it occurs at least
    ``ratio`` times as often as the word, else null, as is ``form_n``.
    ``root`` is reached by following forms to the last, or the word itself.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could run in circles")
    words = staged(words.select("word", "n"), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    found = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best.form", (-F.col("best.less")).alias("form_n")
    )
    common = F.col("form_n") >= F.col("n") * ratio
    found = staged(
        found.withColumns({"form": F.when(common, F.col("form")), "form_n": F.when(common, F.col("form_n"))}),
        "spelling-forms",
    )
    return found.join(follow(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
