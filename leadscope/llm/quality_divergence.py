"""Drop texts whose characters or common words are distributed unlike their language.

For every text two histograms are compared with references of its language by
the Jensen-Shannon distance: kinds of characters, and frequent function words.
The references are the mean histograms of all texts of the language that pass
the base rules, so a long text weighs no more than a short one.  Texts too short
for a stable histogram are not judged by it.

Only Spark SQL functions run here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.common import documents
from leadscope.session import checkpoint_root

SPACES = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"

#: The most frequent function words of English, French, German and Spanish.
COMMON_WORDS = ("the of and to in is that was for it with as on be at by this are from or an "
                "le la les de des et un une du que qui dans pour par sur avec est "
                "der die das und den von zu mit sich dem nicht ein eine auf ist im "
                "el los las del y se con para una su al lo no").split()


def _with(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def _count(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are in a character class."""
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, f"{characters}+", ""))).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words inside windows of three words that the text has twice or more.

    Windows are sorted by hash, so that equal ones are neighbours; the starts of
    those count three words each, less where the next start is closer.  Most
    texts have no equal windows and are not sorted.
    """
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    ordered_windows = lambda found: F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))

    def starts(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(x["hash"] == F.get(ordered, i - 1)["hash"], F.lit(False)) | F.coalesce(x["hash"] == F.get(ordered, i + 1)["hash"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, same), lambda x: x["at"]))

    covered = lambda found: F.aggregate(F.transform(found, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(found, i + 1) - at, F.lit(3)))), F.lit(0), lambda a, b: a + b)
    count = lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(_with(_with(ordered_windows(found), starts), covered))
    return F.when(F.size(words) < 4, 0).otherwise(_with(hashes, count)).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang and counts for each text: the base measures and both histograms."""
    text = F.col("text")
    split = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "words", F.array_remove(F.split(text, f"{SPACES}+"), ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        "doc_id", "lang",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(text).cast("long").alias("n_chars"),
        _count(text, SYMBOLS).alias("n_symbols"),
        _with(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        _count(text, r"\p{Lu}").alias("upper"), _count(text, r"\p{Nd}").alias("digits"), _count(text, r"[.,;:!?'\"()\-]").alias("marks"),
        F.concat(F.lit(" "), F.array_join(F.filter("words", lambda word: word.isin(COMMON_WORDS)), "  "), F.lit(" ")).alias("common"))
    spaces = F.col("n_chars") - F.col("word_chars")
    letters = F.col("word_chars") - reduce(Column.__add__, map(F.col, ("n_symbols", "upper", "digits", "marks")))
    each_word = [((F.char_length("common") - F.char_length(F.replace("common", F.lit(f" {word} "), F.lit("")))) / (len(word) + 2)) for word in COMMON_WORDS]
    return counted.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.array(*[x.cast("double") for x in (letters, F.col("upper"), F.col("digits"), F.col("marks"), F.col("n_symbols"), spaces)]).alias("characters"),
        F.array(*each_word).alias("common"))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms that each sum to 1: 0 if equal, 1 if they have nothing in common."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    return F.sqrt(F.greatest(F.lit(0.0), _sum(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))) / 2))


def judge_quality(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5, judged_from: int = 100, character_limit: tuple[float, float] = (0.1, 1.3), word_limit: tuple[float, float] = (0.12, 2.0)) -> DataFrame:
    """doc_id, text, lang -> doc_id, the base measures, base_failed, both distances, kept.

    A text fails the base rules with fewer than ``least_words`` words, or if more
    than ``most_repeated`` of its words are in repeated windows of three.  From
    ``judged_from`` words on it must also be close to its language: each limit (a, b) allows a
    distance of a + b / sqrt(words), as short texts stray further by chance.

    Every row gives one row, repeated ones too; a null or empty text has no
    words and fails; texts with null as language are compared with each other;
    a null doc_id stays null.
    """
    checkpoint_root(docs.sparkSession)
    counted = text_statistics(docs).withColumn("base_failed", (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    shares = lambda name, total: F.transform(name, lambda x: x / F.greatest(total, F.lit(1.0)))
    counted = counted.select(
        "*", shares("characters", _sum(F.col("characters"))).alias("by_character"),
        F.concat(shares("common", F.col("n_words").cast("double")), F.array(1 - _sum(F.col("common")) / F.greatest("n_words", F.lit(1)))).alias("by_word"),
    ).drop("characters", "common").checkpoint()  # a few hundred bytes a text, read twice
    mean = lambda name, size: F.array(*[F.coalesce(F.avg(F.get(name, F.lit(i))), F.lit(0.0)) for i in range(size)])
    references = counted.where(~F.col("base_failed")).groupBy("lang").agg(mean("by_character", 6).alias("usual_characters"), mean("by_word", len(COMMON_WORDS) + 1).alias("usual_words"))
    beyond = lambda distance, limit: F.col(distance) > limit[0] + limit[1] / F.sqrt("n_words")
    far = beyond("character_distance", character_limit) | beyond("word_distance", word_limit)
    return (
        counted.join(references, "lang", "left")
        .withColumns({"character_distance": js_distance(F.col("by_character"), F.col("usual_characters")), "word_distance": js_distance(F.col("by_word"), F.col("usual_words"))})
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                (~F.col("base_failed") & ((F.col("n_words") < judged_from) | ~F.coalesce(far, F.lit(False)))).alias("kept"),
                "character_distance", "word_distance"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on all documents."""
    return judge_quality(documents(spark, folder))
