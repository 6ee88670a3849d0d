"""Stop word lists, either built in or loaded from a table."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hamsieve.operators.checks import collect_bounded
from hamsieve.sources.schemas import TABLES

BASIC, WIDE = "basic", "wide"
MAX_STOP_WORDS = 100_000

# Common English function words, used when no stop word table is provided.
ENGLISH = frozenset("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself
    she her hers herself it its itself they them their theirs themselves what which who whom
    this that these those am is are was were be been being have has had having do does did doing
    a an the and but if or because as until while of at by for with about against between into
    through during before after above below to from up down in out on off over under again
    further then once here there when where why how all any both each few more most other some
    such no nor not only own same so than too very s t can will just don should now d ll m o re
    ve y ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn needn shan shouldn wasn
    weren won wouldn
    """.split())


def load_stop_words(
    spark: SparkSession, path: str | None, list_name: str = BASIC
) -> frozenset[str]:
    """Load the named list from the table at `path`, or the built-in English list if `path` is None.

    The list size is capped because the words are embedded in the query plan.
    """
    if path is None:
        return ENGLISH
    df = spark.read.schema(TABLES["stop_words"]).parquet(path)
    words_df = df.where(F.col("list_name") == list_name).select("word").dropna()
    return frozenset(
        row.word for row in collect_bounded(words_df, MAX_STOP_WORDS, "stop words")
    )
