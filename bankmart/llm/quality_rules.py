"""Rules that tell running text from junk, as one projection of built-in functions.

``THRESHOLDS`` is the whole rule book: a measure, the range in which a good
text lies, and from how many words on the rule applies.  ``assessed`` compiles
it into column expressions.  Intermediate arrays are bound with ``_let`` so
that Spark computes each once per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.llm import langid

#: White space that separates words.
BLANKS = r"[\x20\x09-\x0D]+"

#: Frequent short words of English, German, French and Spanish; running text of 50 words holds some.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "is", "in", "it", "for", "was",
    "der", "die", "das", "und", "ist", "nicht", "von", "zu", "den", "mit", "sich", "auf",
    "le", "la", "les", "de", "et", "un", "une", "est", "que", "dans", "des", "pour", "en",
    "el", "los", "las", "y", "por", "con", "se", "del", "una", "no",
)
#: The languages that these words are from; texts in others are not expected to hold any.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")

#: (measure, least, most, words from which it applies)
THRESHOLDS = (
    ("mean_word_length", 2.0, 15.0, 1),
    ("symbols_per_word", 0.0, 0.3, 1),
    ("symbol_word_share", 0.0, 0.3, 1),
    ("duplicate_line_share", 0.0, 0.5, 1),
    ("exclamations_per_word", 0.0, 0.3, 1),
    ("stop_word_share", 0.01, 1.0, 50),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs at least twice.

    Windows are sorted by hash, so equal ones stand together; those with an
    equal neighbour cover three words each, less what the next one covers.
    """
    def windows(hashes: Column) -> Column:
        return F.sort_array(F.transform(
            F.sequence(F.lit(1), F.size(hashes) - 2),
            lambda i: F.struct(F.xxhash64(hashes[i - 1], hashes[i], hashes[i + 1]).alias("h"), i.alias("i"))))

    def repeated(found: Column) -> Column:
        return F.sort_array(F.transform(F.filter(
            F.transform(found, lambda x, k: F.struct(
                x["i"].alias("i"),
                (F.coalesce(F.get(found, k - 1)["h"] == x["h"], F.lit(False))
                 | F.coalesce(F.get(found, k + 1)["h"] == x["h"], F.lit(False))).alias("again"))),
            lambda x: x["again"]), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3)))),
                           F.lit(0), lambda total, x: total + x)

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(
        _let(F.transform(words, lambda w: F.xxhash64(w)),
             lambda hashes: _let(windows(hashes), lambda found: _let(repeated(found), covered))))


def measures(text: Column) -> Column:
    """A struct of counts of one text; a missing text has none."""
    def counts(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            _repeated_words(words).cast("bigint").alias("n_repeat_words"),
            F.size(lines).cast("bigint").alias("n_lines"),
            F.size(F.filter(words, lambda w: w.rlike("[#*$%&|<>]"))).cast("bigint").alias("n_symbol_words"),
            F.regexp_count(text, F.lit("!")).cast("bigint").alias("n_exclamations"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("bigint").alias("n_stop_words"),
        )

    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(words, lambda w: _let(lines, lambda li: counts(w, li)))


def _ratios(m: Column) -> dict[str, Column]:
    words = F.greatest(m["n_words"], F.lit(1))
    return {
        "mean_word_length": m["word_chars"] / words,
        "symbols_per_word": m["n_symbols"] / words,
        "symbol_word_share": m["n_symbol_words"] / words,
        "duplicate_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        "exclamations_per_word": m["n_exclamations"] / words,
        "stop_word_share": m["n_stop_words"] / words,
    }


def base_failed(m: Column) -> Column:
    """Too short, or more than half of it repeated."""
    return (m["n_words"] < 50) | (m["n_repeat_words"] * 100 > m["n_words"] * 50)


def without_stop_words(text: Column, lang: Column) -> Column:
    """Whether a text is in a language that ``STOP_WORDS`` does not cover.

    Its letters count for more than ``lang``: a text mostly in other letters
    than Latin ones is in none of the covered languages.  A text without
    letters is in no language.
    """
    covered = F.lower(F.regexp_extract(lang, "^[A-Za-z]+", 0)).isin(*STOP_WORD_LANGUAGES)
    others = F.regexp_count(text, F.lit(r"[\p{L}&&[^\p{IsLatin}]]"))
    return text.rlike(r"\p{L}") & (~F.coalesce(covered, F.lit(False)) | (2 * others > F.regexp_count(text, F.lit(r"\p{L}"))))


def verdict(m: Column, text: Column, lang: Column, thresholds: tuple = THRESHOLDS) -> Column:
    """Whether the measures of a text pass the base rule and every threshold that applies to it."""
    ratios, kept = _ratios(m), ~base_failed(m)
    for name, least, most, from_words in thresholds:
        passed = (m["n_words"] < from_words) | ratios[name].between(least, most)
        kept = kept & (passed | without_stop_words(text, lang) if name == "stop_word_share" else passed)
    return kept


def _languages(documents: DataFrame) -> Column:
    """``lang``, and where it is missing the language learned from the labelled documents."""
    if documents.where("lang IS NULL").isEmpty():
        return F.col("lang")
    known = langid.language(langid.trained(documents))
    return F.coalesce("lang", known(F.when(F.col("lang").isNull(), F.col("text")))["lang_pred"])


def assessed(documents: DataFrame, thresholds: tuple = THRESHOLDS) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` of every document.

    A missing or empty text has no words and fails.  ``lang`` tells whether
    stop words are expected; where it is missing, it is learned from the
    labelled documents.  An unlabelled text in Latin letters whose language no
    document is labelled with is taken for the most similar one.  Repeated rows
    each get a row; other columns are ignored.
    """
    m, text = F.col("m"), F.coalesce("text", F.lit(""))
    return (documents.select("doc_id", text.alias("text"), _languages(documents).alias("lang"), measures(text).alias("m"))
            .select("doc_id", *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                    base_failed(m).alias("base_failed"), verdict(m, F.col("text"), F.col("lang"), thresholds).alias("kept")))
