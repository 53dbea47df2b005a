"""URL filters: patterns indexed by their rarest literal token.

A pattern is a host, its path, or both (``example.com/en/``, ``/wp-login``), with ``*`` for any
characters and ``^`` for the edge of a word. A host fits itself and its subdomains; a pattern that
begins with ``^`` may stand anywhere in the host (``^casino^``). Of the literal tokens that every
matching URL must hold, a pattern is filed under the one that fewest URLs have. Each URL looks up
its own tokens, and only the patterns found there run as regular expressions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import written

# At most so many rules are looked up inside the scan of the URLs, which then needs no shuffle.
RULES_IN_SCAN = 2000
# Rule tables of at most so many rows are broadcast; larger ones are joined by token.
BROADCAST_RULES = 200_000

# Paths that hold no prose: log-in pages, shopping carts, trackers, search results and feeds.
PATHS_WITHOUT_PROSE = [
    "/wp-login", "/wp-admin/*", "/cgi-bin/*", "*/login/*", "*/signin/*", "*/register/*", "*/password/*", "*/cart/*",
    "*/basket/*", "*/checkout/*", "*/search/*", "*/tracking/*", "*/pixel/*", "*/redirect/*", "*/feed/*", "*/rss/*"]
# Words in the names of hosts whose pages are of no use as training text.
HOST_WORDS = {
    "adult": ["adult", "escort", "escorts", "hentai", "nude", "nudes", "porn", "sex", "sexcam", "xxx"],
    "adverts and trackers": ["ad", "ads", "adserver", "adservice", "advert", "adverts", "affiliate", "analytics", "banner",
                             "banners", "clicks", "doubleclick", "popunder", "telemetry", "tracker"],
    "gambling": ["baccarat", "bet", "bets", "betting", "bingo", "blackjack", "bookmaker", "casino", "casinos", "gambling",
                 "jackpot", "lottery", "lotto", "poker", "roulette", "slots", "sportsbook"],
    "malware and piracy": ["crack", "cracks", "keygen", "malware", "nulled", "phishing", "torrent", "torrents", "warez"],
    "pills": ["cialis", "pharma", "pills", "steroids", "tramadol", "viagra", "xanax"],
    "spam": ["backlinks", "linkfarm", "payday", "replica", "seo", "spam"],
}
NO_PROSE = PATHS_WITHOUT_PROSE + [f"^{word}^" for words in HOST_WORDS.values() for word in words]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty
    for null and for a text without ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), upper, lower)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]], rank: int = 1) -> DataFrame:
    """Rules (pattern, verdict) as a table; those of a higher ``rank`` win over all lower ones."""
    rows = [F.struct(F.lit(p).alias("rule"), F.lit(v).alias("verdict"), F.lit(rank).alias("rank")) for p, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda t: t != ""))


def _compiled(rules: DataFrame) -> DataFrame:
    """Adds the regular expression of each rule and its literal tokens.

    A token counts only when the pattern shows where it begins and ends, for next to ``*`` or at
    an open end it may be a part of a longer one. A rule without such a token is filed under the
    empty token, which every URL has.
    """
    escaped = F.regexp_replace("rule", r"([^A-Za-z0-9*/^])", r"\\$1")
    body = F.regexp_replace(F.regexp_replace(escaped, r"\*", ".*"), r"\^", r"\\b")
    whole = F.regexp_replace(F.regexp_replace(F.lower("rule"), r"[a-z0-9]*\*[a-z0-9]*", "/"), r"[a-z0-9]+\z", "")
    # A rule that begins with a slash is about the path alone, as is one that begins with *.
    anywhere = F.substring("rule", 1, 1).isin("/", "*", "^")
    return rules.filter("rule IS NOT NULL").withColumns({
        "regex": F.when(anywhere, F.concat(F.lit(r"(?s)\A[^/]*"), body))
        .otherwise(F.concat(F.lit(r"(?s)\A(?:[^/]*\.)?"), body)),
        "literals": F.concat(_tokens(whole), F.array(F.lit("")))})


def _match_in_scan(parsed: DataFrame, compiled: DataFrame) -> DataFrame:
    """Adds the struct ``_best`` by looking tokens up in an index that is part of the plan.

    Only the counts of the rules' own tokens are shuffled.
    """
    rules = compiled.collect()
    literals = sorted({token for r in rules for token in r.literals if token})
    tokens = F.filter(_tokens(F.col("_site")), lambda t: t.isin(literals))
    counts = {r.token: r.n for r in parsed.select(F.explode(tokens).alias("token")).groupBy("token")
              .agg(F.count(F.lit(1)).alias("n")).collect()} if literals else {}
    index = {}
    for r in rules:
        # A token that no URL has is the rarest of all; the empty one, which all have, comes last.
        rarest = min(r.literals, key=lambda t: (t == "", counts.get(t, 0), t))
        index.setdefault(rarest, []).append(
            {"r": -r["rank"], "l": -len(r.rule), "rule": r.rule, "verdict": r.verdict, "regex": r.regex})
    filed = F.from_json(F.lit(json.dumps(index)),
                        "map<string, array<struct<r: int, l: int, rule: string, verdict: string, regex: string>>>")
    own = F.concat(F.filter(_tokens(F.col("_site")), lambda t: t.isin(list(index))), F.array(F.lit("")))
    found = F.flatten(F.transform(own, lambda t: F.coalesce(F.element_at(filed, t), F.array())))
    return parsed.withColumn("_best", F.array_min(F.filter(found, lambda r: F.rlike(F.col("_site"), r["regex"]))))


def _match_by_join(parsed: DataFrame, compiled: DataFrame, few: bool) -> DataFrame:
    """Adds the struct ``_best`` by joining the tokens of all sites with those of the rules."""
    sites = parsed.select(F.col("_site").alias("site")).distinct()
    tokens = sites.select("site", F.explode(F.concat(_tokens(F.col("site")), F.array(F.lit("")))).alias("token"))
    sized = F.broadcast if few else (lambda table: table)

    wanted = compiled.select(F.explode("literals").alias("token")).distinct()
    frequency = written(tokens.join(sized(wanted), "token").groupBy("token").agg(F.count(F.lit(1)).alias("n")),
                        "url-tokens")
    # A token that no URL has is the rarest of all.
    filed = (compiled.withColumn("token", F.explode("literals")).join(sized(frequency), "token", "left")
             .groupBy("rule", "verdict", "rank", "regex")
             .agg(F.min(F.struct((F.col("token") == "").alias("any"), F.coalesce("n", F.lit(0)), "token")).alias("rarest"))
             .select("rule", "verdict", "rank", "regex", "rarest.token"))
    fits = (tokens.join(sized(filed), "token").filter("site RLIKE regex").groupBy(F.col("site").alias("_site"))
            .agg(F.min(F.struct((-F.col("rank")).alias("r"), (-F.length("rule")).alias("l"), "rule", "verdict")).alias("_best")))
    return parsed.join(written(fits, "url-verdicts"), "_site", "left")


def match_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """``urls`` with host, path, rule and verdict; the last two are null where no rule fits.

    Of several rules that fit, the highest rank wins, then the longest pattern, then the first
    in text order. Every row stays, repeated ones too. A null URL has an empty host and path.
    Existing columns named host, path, rule or verdict are replaced.
    """
    parsed = (urls.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))}).drop("rule", "verdict")
              .withColumn("_site", F.concat("host", "path")))
    compiled, size = _compiled(rules.distinct()), rules.count()
    matched = (_match_in_scan(parsed, compiled) if size <= RULES_IN_SCAN
               else _match_by_join(parsed, compiled, size <= BROADCAST_RULES))
    return matched.withColumns({"rule": F.col("_best.rule"), "verdict": F.col("_best.verdict")}).drop("_best", "_site")
