"""Corpus cleaning: lemmas, stop words and the full cleaning job.

Character-level cleaning is a chain of column expressions
(:mod:`stancekit.functions.text`). Word-level steps look words up in a noun
lexicon and a stop list. Both are fixed word lists, so when their sizes are
within ``INLINE_WORD_LIMIT`` (checked by a count) they are compiled into the
expression as hash sets: lemma candidates are generated from the ending rules
and tested for membership, and the whole cleaning job is a narrow projection
with no shuffle. Larger lexicons take the exploded path instead: each row's
words are exploded with their positions, joined to a word-to-lemma table and
the stop list, and regrouped by row key on rows hash-partitioned by that key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stancekit.functions import text as T
from stancekit.session import BROADCAST_ROW_LIMIT, bounded_broadcast, spread

# Largest noun lexicon, exception list or stop list compiled into expressions.
# A lexicon of this size is a few megabytes in the task binary.
INLINE_WORD_LIMIT = 250_000

# Noun ending rules, in the order they are tried: (inflected ending, base ending).
NOUN_RULES = [
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
]


def lemma_table(nouns: DataFrame, exceptions: DataFrame | None = None,
                lemma_col: str = "lemma") -> DataFrame:
    """Word-to-lemma table for every word whose lemma differs from itself.

    A word's candidates are the word itself, then its exception lemmas if it
    has any, else one result per matching ending rule in rule order. The
    shortest candidate in the noun lexicon wins, the earliest on ties. The
    table is built from the lexicon alone (each rule is inverted on the
    nouns), so its size is bounded by the lexicon, not by the corpus.
    Columns: ``form``, ``lemma``.
    """
    nouns = nouns.select(F.col(lemma_col).alias("lemma")).distinct()
    rules = F.array(*[
        F.struct(F.lit(i + 1).alias("rule"), F.lit(suf).alias("suffix"), F.lit(rep).alias("base"))
        for i, (suf, rep) in enumerate(NOUN_RULES)
    ])
    by_rule = (
        nouns.select("lemma", F.explode(rules).alias("r"))
        .where(F.col("lemma").endswith(F.col("r.base")))
        .select(
            F.concat(
                F.expr("substring(lemma, 1, length(lemma) - length(r.base))"), F.col("r.suffix")
            ).alias("form"),
            "lemma",
            F.col("r.rule").alias("rule"),
        )
    )
    itself = nouns.select(F.col("lemma").alias("form"), "lemma", F.lit(0).alias("rule"))
    candidates = itself.unionByName(by_rule)
    if exceptions is not None:
        exc = exceptions.select("form", "lemma").distinct()
        # A word listed as an exception takes its exception lemmas instead of the rules.
        candidates = itself.unionByName(by_rule.join(exc.select("form").distinct(), "form", "left_anti"))
        # Exception lemmas count only when they are nouns; ties go by lemma text.
        exc_cands = exc.join(nouns, "lemma", "left_semi").select(
            "form", "lemma", (F.lit(100) + F.dense_rank().over(Window.partitionBy("form").orderBy("lemma"))).alias("rule")
        )
        candidates = candidates.unionByName(exc_cands)
    best = candidates.groupBy("form").agg(
        F.min_by("lemma", F.struct(F.length("lemma"), F.col("rule"))).alias("lemma")
    )
    return best.where(F.col("form") != F.col("lemma"))


def collect_words(df: DataFrame | None, col: str, limit: int = INLINE_WORD_LIMIT) -> list[str] | None:
    """Distinct non-null values of a word list, or None when it holds more than ``limit``."""
    if df is None:
        return None
    rows = df.select(col).where(F.col(col).isNotNull()).distinct().limit(limit + 1).collect()
    return None if len(rows) > limit else sorted(r[0] for r in rows)


def collect_exceptions(df: DataFrame | None, limit: int = INLINE_WORD_LIMIT) -> dict[str, list[str]] | None:
    """Irregular forms and their lemmas (sorted), or None when there are more than ``limit`` rows."""
    if df is None:
        return {}
    rows = df.select("form", "lemma").where(F.col("form").isNotNull() & F.col("lemma").isNotNull()) \
        .distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r["form"], []).append(r["lemma"])
    return {k: sorted(v) for k, v in out.items()}


def lemma_column(word: Column, nouns: list[str], exceptions: dict[str, list[str]]) -> Column:
    """The noun lemma of one word, by the candidate rules of :func:`lemma_table`.

    Candidates: the word itself, then its exception lemmas if it has any, else
    one result per matching ending rule in rule order. The first shortest
    candidate in ``nouns`` wins; with none the word stays.
    """
    known = set(nouns)
    # Rules in the order of their results' lengths; the word itself comes before results as long as it is.
    by_length = sorted([("", ""), *NOUN_RULES], key=lambda rule: len(rule[1]) - len(rule[0]))
    cands = F.array(*[
        F.when(word.endswith(suffix), F.concat(word.substr(F.lit(1), F.length(word) - len(suffix)), F.lit(base)))
        for suffix, base in by_length])
    lemma = F.coalesce(F.get(F.filter(cands, lambda c: c.isNotNull() & c.isin(nouns)), 0), word)
    if exceptions:
        # An exception's lemma is known beforehand. The map is searched from its
        # start, so only words that it holds are looked up.
        irregular = {form: min([c for c in (form, *lemmas) if c in known], key=len, default=form)
                     for form, lemmas in sorted(exceptions.items())}
        lemmas = F.create_map(*[F.lit(x) for pair in irregular.items() for x in pair])
        lemma = F.when(word.isin(list(irregular)), F.try_element_at(lemmas, word)).otherwise(lemma)
    # A word that matches no ending rule and is not an exception has only itself
    # as a candidate, so it is returned without building the candidate list.
    endings = [suf for suf, _ in NOUN_RULES if not any(suf != o and suf.endswith(o) for o, _ in NOUN_RULES)]
    may_change = F.lit(False)
    for suffix in endings:
        may_change = may_change | word.endswith(suffix)
    if exceptions:
        may_change = may_change | word.isin(sorted(exceptions))
    return F.when(may_change, lemma).otherwise(word)


def lemmatize_array(words: Column, nouns: list[str], exceptions: dict[str, list[str]]) -> Column:
    return F.transform(words, lambda w: lemma_column(w, nouns, exceptions))


def drop_stopwords_array(words: Column, stops: list[str], case_insensitive: bool = True) -> Column:
    if not stops:
        return words
    return F.filter(words, lambda w: ~(F.lower(w) if case_insensitive else w).isin(stops))


def map_token_arrays(df: DataFrame, key: str, array_col: str, out_col: str,
                     lemmas: DataFrame | None = None, stop_words: DataFrame | None = None,
                     stop_case_insensitive: bool = True) -> DataFrame:
    """Replace words by lemmas and drop stop words in an array column.

    ``df`` must be unique on ``key``. Words are exploded with their position,
    looked up in the broadcast ``lemmas`` table (``form``, ``lemma``), filtered
    against the broadcast ``stop_words`` table (``word``) and regrouped in
    order. Rows whose array ends up empty get ``[]``.
    """
    tokens = df.select(key, F.posexplode(array_col).alias("pos", "word"))
    if lemmas is not None:
        lem = bounded_broadcast(lemmas.select("form", "lemma"))
        tokens = (
            tokens.join(lem, tokens["word"] == lem["form"], "left")
            .select(key, "pos", F.coalesce(F.col("lemma"), F.col("word")).alias("word"))
        )
    if stop_words is not None:
        stops = bounded_broadcast(stop_words.select(F.col("word").alias("stop")).distinct())
        probe = F.lower(F.col("word")) if stop_case_insensitive else F.col("word")
        tokens = tokens.join(stops, probe == stops["stop"], "left_anti")
    regrouped = tokens.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "word"))), lambda s: s["word"]).alias(out_col)
    )
    # Both sides are already partitioned on key; a merge join reuses that and
    # never broadcasts a per-row table on a size estimate.
    out = df.join(regrouped.hint("merge"), key, "left")
    return out.withColumn(out_col, F.coalesce(F.col(out_col), F.array().cast("array<string>")))


def _with_row_key(df: DataFrame, key: str | None) -> tuple[DataFrame, str, bool]:
    """Use ``key`` when given; else number rows from the scan (deterministic per file layout)."""
    if key is not None:
        return df, key, False
    return df.withColumn("_row", F.monotonically_increasing_id()), "_row", True


def lemmatize_words(df: DataFrame, words_col: str, out_col: str, nouns: DataFrame,
                    exceptions: DataFrame | None, key: str | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Replace each word of an array column by its noun lemma."""
    noun_list, exc = collect_words(nouns, "lemma"), collect_exceptions(exceptions)
    if noun_list is not None and exc is not None:
        return spread(df).withColumn(out_col, lemmatize_array(F.col(words_col), noun_list, exc))
    df, k, made = _with_row_key(df, key)
    df = df.repartition(partitions, k) if partitions else df.repartition(k)
    out = map_token_arrays(df, k, words_col, out_col, lemmas=lemma_table(nouns, exceptions))
    return out.drop("_row") if made else out


def remove_stopwords(df: DataFrame, words_col: str, out_col: str, stop_words: DataFrame,
                     key: str | None = None, partitions: int | None = None) -> DataFrame:
    """Drop words whose lower-cased form is a stop word; order and repeats stay."""
    stops = collect_words(stop_words, "word")
    if stops is not None:
        return spread(df).withColumn(out_col, drop_stopwords_array(F.col(words_col), stops))
    df, k, made = _with_row_key(df, key)
    df = df.repartition(partitions, k) if partitions else df.repartition(k)
    out = map_token_arrays(df, k, words_col, out_col, stop_words=stop_words)
    return out.drop("_row") if made else out


def text_cleaner(nouns: DataFrame, exceptions: DataFrame, stop_words: DataFrame) -> Callable[[Column], Column]:
    """All of :func:`clean_corpus` as one expression, for a stream or any other projection.

    The word lists become part of the plan, so they may hold at most
    ``INLINE_WORD_LIMIT`` words each.
    """
    lists = collect_words(nouns, "lemma"), collect_exceptions(exceptions), collect_words(stop_words, "word")
    if None in lists:
        raise ValueError(f"a word list has more than {INLINE_WORD_LIMIT} entries; clean the table with clean_corpus")
    return lambda text: F.array_join(drop_stopwords_array(
        lemmatize_array(T.clean_tokens(text), lists[0], lists[1]), lists[2]), " ")


def clean_corpus(df: DataFrame, text_col: str = "text", key: str | None = "doc_id",
                 nouns: DataFrame | None = None, exceptions: DataFrame | None = None,
                 stop_words: DataFrame | None = None, out_col: str = "preprocessed_text",
                 partitions: int | None = None) -> DataFrame:
    """Add the cleaned form of ``text_col``; every input column passes through.

    Steps, in order: delete emoji, web addresses, tags and non-letters;
    collapse white space; lower-case; split words (and six contractions);
    replace words by noun lemmas; drop stop words; join with single spaces.
    Null text gives ''. Without a lexicon the lemma step is skipped, and
    without a stop list the stop-word step is skipped.

    With word lists small enough to inline this is one narrow projection; the
    exploded path (one exchange on ``key``) serves larger lexicons. Without a
    ``key`` that is unique its rows are numbered.
    """
    noun_list = collect_words(nouns, "lemma") if nouns is not None else []
    exc = collect_exceptions(exceptions) if nouns is not None else {}
    stops = collect_words(stop_words, "word") if stop_words is not None else []
    if noun_list is not None and exc is not None and stops is not None:
        words = T.clean_tokens(F.col(text_col))
        if noun_list:
            words = lemmatize_array(words, noun_list, exc)
        return spread(df).withColumn(out_col, F.array_join(drop_stopwords_array(words, stops), " "))
    df, key, made = _with_row_key(df, key)
    df = df.repartition(partitions, key) if partitions else df.repartition(key)
    words = df.withColumn("_words", T.clean_tokens(F.col(text_col)))
    lemmas = lemma_table(nouns, exceptions) if nouns is not None else None
    mapped = map_token_arrays(words, key, "_words", "_clean", lemmas=lemmas, stop_words=stop_words)
    out = mapped.withColumn(out_col, F.array_join("_clean", " ")).drop("_words", "_clean")
    return out.drop(key) if made else out
