"""Posts whose title nearly repeats another creator's earlier title.

Titles are compared once each, however many posts carry them.  An index finds
the titles that can be near each other; only those are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Two titles are near when at most this many single-character edits apart.
MAX_EDITS = 2
#: How a title may differ from one of equal length or up to two characters
#: shorter: by how much it is longer, and how far the text between the two
#: edited blocks has moved.
_MOVES = [(0, -1), (0, 0), (0, 1), (1, 0), (1, 1), (2, 0), (2, 1), (2, 2)]
_CHARACTERS_PER_BLOCK, _FEWEST_BLOCKS, _MOST_BLOCKS = 5, 6, 16


def plain_title(title) -> Column:
    """A title without regard to letter case and the amount of white space."""
    return F.trim(F.regexp_replace(F.lower(title), r"(?U)\s+", " "))


def _deletion_keys(titles: DataFrame) -> DataFrame:
    """Hashes of each title with two of its blocks deleted.

    Two edits change at most two blocks of a title.  Without those it equals the
    other title without the stretches that stand in their place, which start up
    to two characters earlier or later: ``moved`` keys allow for that, the others
    are of the title's own blocks.
    """
    moves = F.array(*[F.struct(F.lit(longer).alias("longer"), F.lit(shift).alias("shift")) for longer, shift in _MOVES])
    size, blocks = F.col("size"), F.col("blocks")

    def cut(block: Column) -> Column:
        return F.floor(block * size / blocks).cast("int")

    sized = (
        titles.select("id", "plain", F.inline(moves))
        .withColumn("size", F.length("plain") - F.col("longer"))
        .where("size >= 0")
        .withColumn("blocks", F.ceil(size / _CHARACTERS_PER_BLOCK).cast("int"))
        .withColumn("blocks", F.least(F.greatest(blocks, F.lit(_FEWEST_BLOCKS)), F.lit(_MOST_BLOCKS)))
    )
    pairs = sized.select("*", F.explode(F.sequence(F.lit(0), blocks - 2)).alias("first")).select(
        "*", F.explode(F.sequence(F.col("first") + 1, blocks - 1)).alias("second")
    )
    plain, first, second = F.col("plain"), F.col("first"), F.col("second")
    middle = F.substr(plain, cut(first + 1) + F.col("shift") + 1, cut(second) - cut(first + 1))
    rest = F.substr(plain, cut(second + 1) + F.col("longer") + 1)
    return pairs.select(
        "id",
        ((F.col("longer") == 0) & (F.col("shift") == 0)).alias("own"),
        F.xxhash64("size", "first", "second", F.substr(plain, F.lit(1), cut(first)), middle, rest).alias("key"),
    )


def near_titles(titles: DataFrame) -> DataFrame:
    """Pairs of different titles at most two edits apart, each in both directions.

    ``titles`` has distinct values of ``plain``.  Returns plain, near and edits.
    Titles meet only if they agree in all but two blocks, so a phrase that many
    titles share doesn't pair them.
    """
    named = titles.select(F.xxhash64("plain").alias("id"), "plain")
    keys = _deletion_keys(named)
    own = keys.where("own").select("key", F.col("id").alias("other"))
    met = keys.join(own, "key").where("id <> other")
    met = met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    texts = met.join(named.select(F.col("id").alias("a"), F.col("plain").alias("one")), "a").join(
        named.select(F.col("id").alias("b"), F.col("plain").alias("two")), "b"
    )
    edits = F.levenshtein("one", "two", MAX_EDITS)
    near = texts.select("one", "two", edits.alias("edits")).where("edits >= 0")
    ways = F.array(
        F.struct(F.col("one").alias("plain"), F.col("two").alias("near")),
        F.struct(F.col("two").alias("plain"), F.col("one").alias("near")),
    )
    return near.select(F.inline(ways), "edits")


def _first_two(offers: DataFrame) -> DataFrame:
    """Of the posts offered for each title, the first of each of the two earliest creators."""
    firsts = offers.groupBy("plain", "source_creator_handle").agg(F.min("post").alias("post"))
    order = Window.partitionBy("plain").orderBy("post", "source_creator_handle")
    return firsts.withColumn("place", F.row_number().over(order)).where("place <= 2")


def title_copies(posts: DataFrame) -> DataFrame:
    """Each post with a near title that another creator published on an earlier day.

    ``posts`` has one row per post: video_id, creator_handle, title and
    published_date; it is read several times, so store it first.  The source is
    the earliest such post, then that with the smallest id.  For any creator it is
    among the first posts of the title's two earliest creators, so no more are
    kept for a title.  Posts without creator, date or title are left out.
    """
    known = posts.dropna(subset=["creator_handle", "published_date", "title"])
    known = known.select("video_id", "creator_handle", "title", "published_date", plain_title("title").alias("plain"))
    own = known.select(
        "plain",
        F.col("creator_handle").alias("source_creator_handle"),
        F.struct("published_date", "video_id", F.lit(0).alias("edits")).alias("post"),
    )
    earliest = _first_two(own)
    others = near_titles(known.select("plain").distinct()).join(earliest.withColumnRenamed("plain", "near"), "near")
    others = others.select("plain", "source_creator_handle", F.col("post").withField("edits", F.col("edits")).alias("post"))
    offers = _first_two(earliest.select("plain", "source_creator_handle", "post").unionByName(others))
    ranked = offers.groupBy("plain").agg(
        F.sort_array(F.collect_list(F.struct("place", "post", "source_creator_handle"))).alias("offers")
    )
    foreign = F.filter("offers", lambda offer: offer["source_creator_handle"] != F.col("creator_handle"))
    found = known.join(ranked, "plain").withColumn("source", F.get(foreign, F.lit(0)))
    return found.where(F.col("source.post.published_date") < F.col("published_date")).select(
        "video_id",
        "creator_handle",
        "title",
        F.col("source.post.video_id").alias("source_video_id"),
        "source.source_creator_handle",
        "source.post.edits",
    )
