"""Groups of spelling variants: rare words that differ by one letter from a far more frequent one.

Comparing all words with each other grows with the square of the vocabulary.  Asymmetric chunks avoid that.  As one side
of a pair, a word gives its two disjoint halves; a single edit touches one of them and leaves the other whole.  As the
other side, it gives its positional grams at all places where the half of a word can then stand, shifted by one place at
most.  Many words share a half, so the touched half is halved again by the same rule, and one of its halves has to fit
too.  Words that meet in such a chunk are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.session import checkpoint_root
from meridian.sources.tables import read_table

#: Letters of the Latin script up to U+00FF; every other character separates words.
LETTERS = "[A-Za-zÀ-ÿ]"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(word: Column) -> Column:
    """``word`` with A-Z in lower case and all other letters as they are."""
    # plain ASCII words, nearly all of them, take the fast way
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, _CAPITALS, _CAPITALS.lower()))


def spelled_words(df: DataFrame, text: str = "text", output: str = "word", shortest: int = 7) -> DataFrame:
    """A row for every word of at least ``shortest`` letters in ``text``, A-Z in lower case, with the other columns of ``df``.

    Null and empty texts have no words, a text of any length is read whole, and a column named ``output`` is replaced.
    """
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    others = [c for c in df.columns if c not in (text, output)]
    return df.select(*others, F.explode(runs).alias(output)).withColumn(output, lower_ascii(F.col(output)))


def near_words(words: DataFrame, word: str = "word") -> DataFrame:
    """All ordered pairs ``word``, ``near`` of distinct words that differ by one inserted, deleted or replaced letter.

    ``words`` has each word once; words of fewer than two letters are not compared.
    """
    known = words.select(F.col(word).alias("word")).where(F.char_length("word") >= 2).withColumn("size", F.char_length("word"))

    def chunks(size: Column) -> Column:
        """What a pair shares if the edited word had ``size`` letters: a half of it, and a half of the other half."""
        half, end = F.floor(size / 2).cast("int"), F.ceil(size / 2).cast("int")
        after, before = F.floor(end / 2).cast("int"), F.floor(half / 2).cast("int")
        shared = [(half + after, F.lit(0)), (half, end - after), (before, end), (F.lit(0), size - before)]  # letters at the start, at the end
        return F.array(*[
            F.struct(size.alias("cut"), F.lit(k).alias("half"), F.substring("word", F.lit(1), start).alias("head"), F.substring(F.col("word"), F.col("size") - stop + 1, stop).alias("tail"))
            for k, (start, stop) in enumerate(shared)
        ])

    halves = known.select(F.col("word").alias("one"), F.inline(chunks(F.col("size"))))
    grams = known.select("word", F.inline(F.concat(*[chunks(F.col("size") + shift) for shift in (-1, 0, 1)])))
    return (
        halves.join(grams, ["cut", "half", "head", "tail"]).where(F.levenshtein("one", "word", 1) == 1)
        .select(F.col("one").alias("word"), F.col("word").alias("near")).distinct()
    )


def spelling_forms(words: DataFrame, word: str = "word", shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Every word with the frequent word that it is likely a variant of.

    ``words`` has a row for each occurrence.  Words with at least ``shortest`` letters and ``least`` occurrences are
    returned once: ``word``; ``n``, its occurrences; ``n_near``, how many others differ by one letter; ``form``, the most
    frequent of these (of equally frequent ones the first in code-point order) if it occurs ``ratio`` times as often or
    more, else null, and its occurrences ``form_n``; ``root``, the last word reached from form to form.  Null words are
    ignored, and other columns are not read.
    """
    checkpoint_root(words.sparkSession)
    counted = words.groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n")).where((F.char_length("word") >= shortest) & (F.col("n") >= least)).checkpoint()
    frequency = counted.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = near_words(counted).join(frequency, "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    found = counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")).checkpoint()
    # every form is much more frequent than its word, so chains are short; each round doubles the steps taken
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_forms(spelled_words(read_table(spark, data_dir, "documents", ["text"])))
