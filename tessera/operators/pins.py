"""Reports on the pins themselves: clean typed values, follower bands and tags.

Text is trimmed of spaces, tabs, carriage returns and line feeds only. Inputs are the rows of
:func:`tessera.operators.topic.latest_per_key`, or accepted messages where time counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.topic import utc_day

# What the feed writes where it has no value, in lower case.
PLACEHOLDERS = ("n/a", "no description available.", "user info error", "image src error.", "no tags")
BANDS = (0, 1_000, 10_000, 100_000, 1_000_000)


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\r\n"))


def clean_text(name: str) -> Column:
    """The trimmed text, null when nothing or only a placeholder is left."""
    text = trimmed(F.col(name))
    plain = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(~plain.isin("", *PLACEHOLDERS), text)


def follower_number(name: str = "follower_count") -> Column:
    """A count such as 950, 12k, 1.5k or 3M as an exact integer; null for anything else.

    The digits are shifted as text, so no product is rounded.
    """
    text = trimmed(F.col(name))
    pattern = r"\A([0-9]+)(?:\.([0-9]+))?([kKmM]?)\z"
    fraction = F.regexp_replace(F.regexp_extract(text, pattern, 2), r"0+\z", "")
    unit = F.lower(F.regexp_extract(text, pattern, 3))
    places = F.when(unit == "k", 3).when(unit == "m", 6).otherwise(0)
    digits = F.concat(F.regexp_extract(text, pattern, 1), F.rpad(fraction, places, F.lit("0")))
    return F.when(text.rlike(pattern) & (F.length(fraction) <= places), digits.try_cast("bigint"))


def tag_array(text: Column) -> Column:
    """The trimmed, non-empty parts of a comma-separated list, in order."""
    return F.filter(F.transform(F.split(text, ","), trimmed), lambda tag: tag != "")


def _tag_set(name: str = "tag_list") -> Column:
    """The distinct tags of a list in lower case, without the placeholder."""
    return F.array_distinct(F.filter(F.transform(tag_array(F.col(name)), F.lower), lambda tag: tag != "no tags"))


def clean_pins(latest: DataFrame) -> DataFrame:
    """One typed row per pin: placeholders null, followers a number, tags a list."""
    return latest.select(
        "unique_id", clean_text("category").alias("category"), "index", clean_text("title").alias("title"),
        clean_text("description").alias("description"), follower_number().alias("followers"),
        tag_array(clean_text("tag_list")).alias("tags"), clean_text("is_image_or_video").alias("is_image_or_video"),
        clean_text("image_src").alias("image_src"), "downloaded", clean_text("save_location").alias("save_location"),
        F.col("timestamp").alias("updated_at"))


def pins_per_follower_band(latest: DataFrame) -> DataFrame:
    """Pins per band of follower count; texts that are no number count under a null band."""
    number = follower_number()
    band = F.lit(None).cast("bigint")
    for start in BANDS:
        band = F.when(number >= start, F.lit(start).cast("bigint")).otherwise(band)
    return latest.groupBy(band.alias("band_from")).agg(F.count(F.lit(1)).alias("pins"))


def trending_tags(accepted: DataFrame, places: int = 20) -> DataFrame:
    """Per UTC day, the tags that gained most pins on the day before.

    A tag's pins on a day are distinct, so repeated messages change nothing.
    """
    used = accepted.select(utc_day("timestamp").alias("day"), "unique_id", F.explode(_tag_set()).alias("tag")).distinct()
    daily = used.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("pins"))
    before = Window.partitionBy("tag").orderBy("day")
    previous = F.when(F.lag("day").over(before) == F.date_sub("day", 1), F.lag("pins").over(before))
    rise = daily.withColumn("rise", F.col("pins") - F.coalesce(previous, F.lit(0)))
    order = Window.partitionBy("day").orderBy(F.desc("rise"), F.desc("pins"), "tag")
    return (rise.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= places)
            .select("day", "place", "tag", "pins", "rise"))


def related_tags(latest: DataFrame) -> DataFrame:
    """Pairs of tags that pins carry together, with their Jaccard similarity over pins.

    Pairs are formed within one pin's own short list and counted before they are shuffled.
    """
    pins = latest.select(F.array_sort(_tag_set()).alias("tags"))
    counts = pins.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    pairs = (pins.select("tags", F.posexplode("tags").alias("at", "tag"))
             .select("tag", F.explode(F.expr("slice(tags, at + 2, size(tags))")).alias("related_tag"))
             .groupBy("tag", "related_tag").agg(F.count(F.lit(1)).alias("pins_together")))
    either = F.col("n") + F.col("m") - F.col("pins_together")
    return (pairs.join(counts, "tag").join(counts.select(F.col("tag").alias("related_tag"), F.col("n").alias("m")), "related_tag")
            .select("tag", "related_tag", "pins_together", (F.col("pins_together") / either).alias("similarity")))
