"""Text jobs over a corpus stored one line per row: word counts, top words, grep and sort.

Words are whitespace-separated tokens, whitespace as defined in ``meridian.functions.text``.  Word pairs are neighbours
within a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.text import normalize_text, strip_text, tokens
from meridian.operators.aggregate import top_k
from meridian.operators.ordering import number_rows
from meridian.session import checkpoint_root, work_folder
from meridian.sources.files import keyed_text_sink, text_scan, text_sink
from meridian.sources.tables import read_lines

CORPUS = "corpus_lines"


def words_normalized(lines: DataFrame, col: str = "line") -> DataFrame:
    """One row per word after deleting non-letters and lower-casing: ``word``."""
    return lines.select(F.explode(tokens(normalize_text(F.col(col)))).alias("word"))


def words_raw(lines: DataFrame, col: str = "line") -> DataFrame:
    """One row per whitespace-separated token, unchanged: ``word``."""
    return lines.select(F.explode(tokens(F.col(col))).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """``(word, count)``; the partial aggregation pre-counts frequent words inside every task."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_normalized_of(lines: DataFrame) -> DataFrame:
    """Normalised word counts of a frame of text lines."""
    return count_words(words_normalized(lines))


def word_count_raw_of(lines: DataFrame) -> DataFrame:
    """Raw token counts of a frame of text lines."""
    return count_words(words_raw(lines))


def top_words_of(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent normalised words, ties by word."""
    return top_k(word_count_normalized_of(lines), [F.desc("count"), F.asc("word")], k)


def word_associations_of(lines: DataFrame, least: int = 5) -> DataFrame:
    """Pairs of neighbouring normalised words that occur at least ``least`` times and more often than by chance.

    ``lift`` compares a pair's count with what its words' frequencies in first and second place suggest.  Pairs are counted
    once; the words' totals come from these counts, so a frequent word is added up by many tasks.
    """
    words = lines.select(tokens(normalize_text(F.col("line"))).alias("words"))
    neighbours = F.arrays_zip(F.col("words").alias("first_word"), F.slice("words", 2, F.size("words")).alias("second_word"))
    # both conditions stand here, or else the joins below add the one they miss to some uses of the counts and Spark counts again
    pairs = (words.select(F.inline(neighbours)).where("first_word is not null and second_word is not null")
             .groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("pair_count")))
    firsts = pairs.groupBy("first_word").agg(F.sum("pair_count").alias("firsts"))
    seconds = pairs.groupBy("second_word").agg(F.sum("pair_count").alias("seconds"))
    # products of two counts may exceed 64 bits
    whole = lambda c: c.cast("decimal(19,0)")
    seen = whole(F.col("pair_count")) * whole(pairs.agg(F.sum("pair_count")).scalar())
    chance = whole(F.col("firsts")) * whole(F.col("seconds"))
    found = pairs.where(F.col("pair_count") >= least).join(firsts, "first_word").join(seconds, "second_word")
    lifted = found.select("first_word", "second_word", "pair_count", seen.alias("seen"), chance.alias("chance")).where("seen > chance")
    return lifted.select("first_word", "second_word", "pair_count", (F.col("seen").cast("double") / F.col("chance").cast("double")).alias("lift"))


def grep_of(lines: DataFrame, pattern: str = "Hadoop") -> DataFrame:
    """Stripped lines containing a match of a Java regular expression (unanchored, case-sensitive)."""
    stripped = lines.select(strip_text(F.col("line")).alias("line"))
    return stripped.where(F.col("line").rlike(pattern))


def sorted_lines_of(lines: DataFrame) -> DataFrame:
    """``(position, line)``: stripped lines in code-point order, numbered over the whole input."""
    stripped = lines.select(strip_text(F.col("line")).alias("line"))
    return number_rows(stripped, ["line"], name="position").select("position", "line").orderBy("position")


# ---------------------------------------------------------------- jobs over a data folder

def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized word counts of the corpus."""
    return word_count_normalized_of(read_lines(spark, data_dir, CORPUS))


def word_count_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw token counts of the corpus."""
    return word_count_raw_of(read_lines(spark, data_dir, CORPUS))


def top_words(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent normalized words of the corpus."""
    return top_words_of(read_lines(spark, data_dir, CORPUS), k)


def word_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words of the corpus that attract each other."""
    return word_associations_of(read_lines(spark, data_dir, CORPUS))


def grep_lines(spark: SparkSession, data_dir: str, pattern: str = "Hadoop") -> DataFrame:
    """Stripped corpus lines matching ``pattern``, duplicates kept."""
    return grep_of(read_lines(spark, data_dir, CORPUS), pattern)


def sort_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stripped corpus lines in one total order with their positions."""
    return sorted_lines_of(read_lines(spark, data_dir, CORPUS))


# ---------------------------------------------------------------- jobs that also write their result
# ``out`` names the folder to write, by default a fresh work folder.

def _written_lines(counts: DataFrame, out: str) -> DataFrame:
    """Write ``word TAB count`` lines and read them back; words hold no white space, so nothing is lost."""
    keyed_text_sink(counts, out, "word", ["count"])
    fields = F.split("line", "\t")
    return text_scan(counts.sparkSession, out).select("line", fields[0].alias("word"), fields[1].cast("long").alias("count"))


def _written_counts(counts: DataFrame, out: str) -> DataFrame:
    return _written_lines(counts, out).drop("line")


def export_word_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Normalized word counts of the corpus, written as ``word TAB count`` lines."""
    return _written_counts(word_count_normalized(spark, data_dir), out or work_folder(spark, "word-counts"))


def export_raw_word_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Raw token counts of the corpus, written as ``word TAB count`` lines."""
    return _written_counts(word_count_raw(spark, data_dir), out or work_folder(spark, "raw-word-counts"))


def word_count_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The written lines of the corpus's raw token counts, whole and split into word and count."""
    return _written_lines(word_count_raw(spark, data_dir), out or work_folder(spark, "word-count-lines"))


def export_matching_lines(spark: SparkSession, data_dir: str, pattern: str = "Hadoop", out: str | None = None) -> DataFrame:
    """Stripped corpus lines matching ``pattern``, written as text; the corpus is searched once."""
    checkpoint_root(spark)
    found = grep_lines(spark, data_dir, pattern).checkpoint()
    text_sink(found, out or work_folder(spark, "matching-lines"))
    return found


def export_sorted_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """All stripped corpus lines with their positions, written as text in total order."""
    rows = sort_lines(spark, data_dir)
    text_sink(rows, out or work_folder(spark, "sorted-lines"))
    return rows


# ---------------------------------------------------------------- jobs over text files

def run_word_count(spark: SparkSession, inputs, out: str, normalized: bool = True) -> None:
    """Read text files and write one ``word TAB count`` line per word to ``out``."""
    lines = text_scan(spark, inputs)
    counts = word_count_normalized_of(lines) if normalized else word_count_raw_of(lines)
    keyed_text_sink(counts, out, "word", ["count"])


def run_top_words(spark: SparkSession, inputs, out: str, k: int = 5) -> None:
    """Write the k most frequent normalized words as ``word TAB count`` lines, most frequent first."""
    keyed_text_sink(top_words_of(text_scan(spark, inputs), k).coalesce(1), out, "word", ["count"])


def run_grep(spark: SparkSession, inputs, out: str, pattern: str = "Hadoop") -> None:
    """Write the stripped lines that match ``pattern`` as a text output."""
    text_sink(grep_of(text_scan(spark, inputs), pattern), out)


def run_sort(spark: SparkSession, inputs, out: str) -> None:
    """Write all stripped lines as one text output in total order (range-partitioned part files,
    read in part-number order)."""
    stripped = text_scan(spark, inputs).select(strip_text(F.col("line")).alias("line"))
    # the unique tie-breaker lets the range partitioner spread a line repeated very often over
    # several tasks instead of one
    tie = F.monotonically_increasing_id()
    text_sink(stripped.withColumn("_tie", tie).orderBy("line", "_tie").drop("_tie"), out)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

# The whitespace class of meridian.functions.text in RE2 syntax.
_WS_RE2 = r"\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

WORD_COUNT_NORMALIZED_SQL = f"""
SELECT word, COUNT(*) AS count FROM (
  SELECT unnest(regexp_extract_all(lower(regexp_replace(line, '[^A-Za-z{_WS_RE2}]', '', 'g')),
                                   '[^{_WS_RE2}]+')) AS word
  FROM corpus_lines) GROUP BY word"""

WORD_COUNT_RAW_SQL = f"""
SELECT word, COUNT(*) AS count FROM (
  SELECT unnest(regexp_extract_all(line, '[^{_WS_RE2}]+')) AS word FROM corpus_lines) GROUP BY word"""

WORD_COUNT_EXPORT_SQL = f"""
SELECT word || chr(9) || count AS line, word, count FROM ({WORD_COUNT_RAW_SQL})"""

WORD_ASSOCIATIONS_SQL = f"""
WITH w AS (SELECT regexp_extract_all(lower(regexp_replace(line, '[^A-Za-z{_WS_RE2}]', '', 'g')), '[^{_WS_RE2}]+') AS words FROM corpus_lines),
k AS (SELECT words, unnest(range(1, len(words))) AS k FROM w),
p AS (SELECT words[k] AS first_word, words[k + 1] AS second_word FROM k),
c AS (SELECT first_word, second_word, count(*) AS pair_count FROM p GROUP BY ALL),
f AS (SELECT first_word, count(*) AS firsts FROM p GROUP BY ALL), s AS (SELECT second_word, count(*) AS seconds FROM p GROUP BY ALL)
SELECT first_word, second_word, pair_count, pair_count * n / (firsts * seconds) AS lift
FROM c JOIN f USING (first_word) JOIN s USING (second_word), (SELECT count(*) AS n FROM p)
WHERE pair_count >= 5 AND pair_count * n > firsts * seconds"""

TOP_WORDS_SQL = f"""
SELECT word, count FROM ({WORD_COUNT_NORMALIZED_SQL}) ORDER BY count DESC, word LIMIT 5"""

STRIPPED_LINES_SQL = f"""
SELECT regexp_replace(line, '^[{_WS_RE2}]+|[{_WS_RE2}]+$', '', 'g') AS line FROM corpus_lines"""

GREP_LINES_SQL = f"""
SELECT line FROM ({STRIPPED_LINES_SQL}) WHERE regexp_matches(line, 'Hadoop')"""

SORT_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY line) AS BIGINT) AS position, line FROM ({STRIPPED_LINES_SQL})"""
