"""Marketplace competitor tracking: endpoints, growth, market share, summaries, price cuts.

Listings arrive with exact repeated rows; every operator here starts from the distinct
rows (``distinct_listings``), and a listing has at most one row per date after that.
Per-listing results are aggregates (``min_by``/``max_by`` of a struct), not sorted
windows, so they reduce map-side. Share denominators are one row per date: small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchlens.functions.columns import percent, round_half_even
from merchlens.operators.windows import grouped_quantiles
from merchlens.session import materialize

LISTING_COLUMNS = ["date", "asin", "name", "bsr", "price", "reviews", "rating"]


def distinct_listings(listings: DataFrame) -> DataFrame:
    return listings.select(*LISTING_COLUMNS).distinct()


def listing_endpoints(listings: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """First and last tracked row of every listing, values as recorded (NULLs kept).

    ``extra`` maps output names to aggregates over the listing's distinct rows, computed
    in the same pass.
    """
    extra = extra or {}
    d = distinct_listings(listings)
    # Dates are unique per listing; the full row breaks ties if a feed ever repeats a date.
    order = F.struct("date", "bsr", "reviews", "price", "rating", "name")
    first = F.min_by(F.struct("date", "price", "reviews"), order)
    last = F.max_by(F.struct("date", "name", "bsr", "price", "reviews", "rating"), order)
    return (d.groupBy("asin").agg(first.alias("f"), last.alias("l"),
                                  *[agg.alias(name) for name, agg in extra.items()])
            .select("asin", F.col("f.date").alias("first_date"), F.col("f.price").alias("first_price"),
                    F.col("f.reviews").alias("first_reviews"), F.col("l.date").alias("last_date"),
                    F.col("l.name").alias("last_name"), F.col("l.bsr").alias("last_bsr"),
                    F.col("l.price").alias("last_price"), F.col("l.reviews").alias("last_reviews"),
                    F.col("l.rating").alias("last_rating"), *extra))


def _change_pct(first, last):
    return round_half_even(percent(F.col(last) - F.col(first), F.when(F.col(first) != 0, F.col(first))), 1)


def listing_growth(endpoints: DataFrame) -> DataFrame:
    """Percentage change in price and in reviews from first to last row (1 dp)."""
    return endpoints.select("asin", _change_pct("first_price", "last_price").alias("price_change_pct"),
                            _change_pct("first_reviews", "last_reviews").alias("review_growth_pct"))


def _share_denominators(d: DataFrame) -> DataFrame:
    return d.groupBy("date").agg(F.sum(F.try_divide(F.lit(1.0), F.col("bsr"))).alias("_denom"))


def market_share(listings: DataFrame, endpoints: DataFrame | None = None,
                 as_of: str = "own") -> DataFrame:
    """Share = 100 x (1 / latest rank) / sum of 1 / rank of the listings present on a date.

    ``as_of="own"`` uses each listing's own last date (shares need not add to 100 when
    listings stop early); ``"global"`` uses the table's last date for every listing.
    Returns asin, last_date and share_pct first, then the endpoint columns it used.
    """
    d = distinct_listings(listings)
    ends = endpoints if endpoints is not None else listing_endpoints(listings)
    denoms = _share_denominators(d)
    if as_of == "own":
        joined = ends.join(denoms, ends["last_date"] == denoms["date"], "left")
    elif as_of == "global":
        last = d.agg(F.max("date").alias("date"))
        joined = ends.crossJoin(F.broadcast(denoms.join(last, "date")))
    else:
        raise ValueError("as_of must be 'own' or 'global'")
    share = round_half_even(percent(F.try_divide(F.lit(1.0), F.col("last_bsr")), F.col("_denom")), 1)
    return joined.select(*ends.columns, share.alias("share_pct")).select(
        "asin", "last_date", "share_pct", *[c for c in ends.columns if c not in ("asin", "last_date")])


def competitor_summary(listings: DataFrame) -> DataFrame:
    """Per listing: latest name, rank, price, reviews; growth; mean rating (2 dp); share."""
    ends = listing_endpoints(listings, {"mean_rating": round_half_even(F.avg("rating"), 2)})
    growth = [_change_pct("first_price", "last_price").alias("price_change_pct"),
              _change_pct("first_reviews", "last_reviews").alias("review_growth_pct")]
    return (market_share(listings, ends.select("*", *growth))
            .select("asin", F.col("last_name").alias("name"), F.col("last_bsr").alias("bsr"),
                    F.col("last_price").alias("price"), "price_change_pct",
                    F.col("last_reviews").alias("reviews"), "review_growth_pct", "mean_rating",
                    "share_pct")
            .orderBy("bsr", "asin"))


def competitor_kpis(summary: DataFrame) -> DataFrame:
    """One row: listings, the leader (smallest rank, then asin) with rank and share, best
    mean rating and mean share."""
    leader = F.min_by(F.struct("asin", "name", "bsr", "share_pct"), F.struct("bsr", "asin"))
    return (summary.agg(F.count(F.lit(1)).alias("listings"), leader.alias("lead"),
                        F.max("mean_rating").alias("top_rating"), F.avg("share_pct").alias("mean_share"))
            .select("listings", F.col("lead.asin").alias("leader_asin"),
                    F.col("lead.name").alias("leader_name"), F.col("lead.bsr").alias("leader_bsr"),
                    F.col("lead.share_pct").alias("leader_share"), "top_rating", "mean_share"))


def listing_trends(listings: DataFrame, asins: Sequence[str] | None = None, first_n: int = 5) -> DataFrame:
    """History of the chosen listings; by default the first ``first_n`` asins in order.

    An explicit empty selection means all listings. The default selection has at most
    ``first_n`` rows, so it is broadcast for the semi-join.
    """
    d = distinct_listings(listings)
    if asins is None:
        chosen = d.select("asin").distinct().orderBy("asin").limit(first_n)
        d = d.join(F.broadcast(chosen), "asin", "left_semi")
    elif len(asins) > 0:
        d = d.where(F.col("asin").isin(list(asins)))
    return d.select("asin", "date", "name", "bsr", "price", "rating", "reviews").orderBy("asin", "date")


def price_war_signals(listings: DataFrame, cut: float = 0.05) -> DataFrame:
    """Rows where a listing's price fell by more than ``cut`` from its previous tracked row."""
    w = Window.partitionBy("asin").orderBy("date")
    d = distinct_listings(listings).withColumn("prev_price", F.lag("price").over(w))
    cond = (F.col("price").isNotNull() & F.col("prev_price").isNotNull()
            & (F.col("price") < F.lit(1.0 - cut) * F.col("prev_price")))
    change = round_half_even(percent(F.col("price") - F.col("prev_price"), F.col("prev_price")), 1)
    return (d.where(cond).select("asin", "date", "prev_price", "price", change.alias("change_pct"))
            .orderBy("asin", "date"))


def name_words(name: Column) -> Column:
    """The distinct words of a name: its runs of letters of any script, in lower case."""
    runs = F.regexp_extract_all(name, F.lit(r"\p{L}+"), F.lit(0))
    return F.array_distinct(F.transform(runs, lambda w: F.lower(w)))


def market_niches(listings: DataFrame) -> DataFrame:
    """Per word in the names of the last date's listings: how much demand they have, and how strong they are.

    Demand is the share of inverse best-seller ranks, in percent of all that day's listings. A
    listing counts for each of its words, so shares don't add up to 100.
    """
    last = listings.agg(F.max("date").alias("date"))
    current = materialize(distinct_listings(listings).where("bsr > 0").join(F.broadcast(last), "date"))
    total = current.agg(F.sum(1 / F.col("bsr")).alias("total"))
    named = materialize(current.select(F.explode(name_words(F.col("name"))).alias("word"), "bsr", "price", "reviews", "rating"))
    niches = named.groupBy("word").agg(F.count("*").alias("listings"), F.sum(1 / F.col("bsr")).alias("demand"), F.avg("rating").alias("mean_rating"))
    for column in ("price", "reviews"):
        medians = grouped_quantiles(named, ["word"], column, [0.5])
        niches = niches.join(medians.select("word", F.col("quantiles")[0].alias(f"median_{column}")), "word", "left")
    return niches.crossJoin(F.broadcast(total)).select(
        "word", "listings", percent(F.col("demand"), F.col("total")).alias("share_pct"), "median_price", "median_reviews", "mean_rating")


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of distinct word sets (``words``) whose common words are at least half of all their words.

    Such sets share a word among the rarer half of each (and one more), so only these words
    are joined on. Very frequent words are thereby hardly ever looked up.
    """
    sides = [side.select("words").distinct().where(F.size("words") > 0) for side in (left, right)]
    single = [side.select("words", F.explode("words").alias("word")) for side in sides]
    counts = single[0].union(single[1]).groupBy("word").agg(F.count("*").alias("n"))

    def rare(words: DataFrame, name: str) -> DataFrame:
        ordered = words.join(counts, "word").groupBy("words").agg(F.sort_array(F.collect_list(F.struct("n", "word"))).alias("o"))
        half = F.slice("o.word", F.lit(1), F.floor(F.size("o") / 2).cast("int") + 1)
        return ordered.select(F.col("words").alias(name), F.explode(half).alias("word"))

    common = F.size(F.array_intersect("left_words", "right_words"))
    total = F.size("left_words") + F.size("right_words") - common
    return (rare(single[0], "left_words").join(rare(single[1], "right_words"), "word")
            .where(2 * common >= total).select("left_words", "right_words").distinct())


def matched_listings(catalog: DataFrame, endpoints: DataFrame) -> DataFrame:
    """product_id, asin and market price of every priced listing with a name similar to the product's."""
    products = materialize(catalog.select("product_id", F.array_sort(name_words(F.col("name"))).alias("words")))
    listings = materialize(endpoints.where("last_price IS NOT NULL").select(
        "asin", F.col("last_price").alias("market_price"), F.array_sort(name_words(F.col("last_name"))).alias("words")))
    pairs = similar_names(products, listings)
    return (products.join(pairs, F.col("words") == F.col("left_words")).select("product_id", "right_words")
            .join(listings, F.col("words") == F.col("right_words")).select("product_id", "asin", "market_price"))


def price_benchmark(catalog: DataFrame, matches: DataFrame) -> DataFrame:
    """Each catalog price against the median price of the similar listings."""
    market = matches.groupBy("product_id").agg(F.count("*").alias("similar_listings"), F.median("market_price").alias("market_price"))
    gap = percent(F.col("price") - F.col("market_price"), F.when(F.col("market_price") != 0, F.col("market_price")))
    return catalog.select("product_id", "price").join(market, "product_id", "left").select(
        "product_id", "price", F.coalesce("similar_listings", F.lit(0)).alias("similar_listings"), "market_price", gap.alias("gap_pct"))


# The same results stated in SQL (DuckDB dialect) over views named after the tables;
# the tests compare the two.
_D = "(SELECT DISTINCT date, asin, name, bsr, price, reviews, rating FROM listings)"

LISTING_ENDPOINTS_SQL = f"""
SELECT asin, MIN(date) AS first_date, arg_min(price, date) AS first_price,
       arg_min(reviews, date) AS first_reviews, MAX(date) AS last_date,
       arg_max(name, date) AS last_name, arg_max(bsr, date) AS last_bsr,
       arg_max(price, date) AS last_price, arg_max(reviews, date) AS last_reviews,
       arg_max(rating, date) AS last_rating
FROM {_D} d GROUP BY asin
"""

LISTING_GROWTH_SQL = f"""
SELECT asin,
  round_even(CASE WHEN first_price <> 0 THEN 100.0::DOUBLE * (last_price - first_price) / first_price END, 1) AS price_change_pct,
  round_even(CASE WHEN first_reviews <> 0 THEN 100.0::DOUBLE * (last_reviews - first_reviews) / first_reviews END, 1) AS review_growth_pct
FROM ({LISTING_ENDPOINTS_SQL})
"""

MARKET_SHARE_SQL = f"""
WITH e AS ({LISTING_ENDPOINTS_SQL}),
dn AS (SELECT date, SUM(1.0::DOUBLE / bsr) AS denom FROM {_D} d GROUP BY date)
SELECT e.asin, e.last_date, round_even(100.0::DOUBLE * (1.0::DOUBLE / e.last_bsr) / dn.denom, 1) AS share_pct
FROM e LEFT JOIN dn ON e.last_date = dn.date
"""

MARKET_SHARE_GLOBAL_SQL = f"""
WITH e AS ({LISTING_ENDPOINTS_SQL}),
dn AS (SELECT SUM(1.0::DOUBLE / bsr) AS denom FROM {_D} d WHERE date = (SELECT MAX(date) FROM listings))
SELECT e.asin, e.last_date, round_even(100.0::DOUBLE * (1.0::DOUBLE / e.last_bsr) / (SELECT denom FROM dn), 1) AS share_pct
FROM e
"""

COMPETITOR_SUMMARY_SQL = f"""
SELECT e.asin, e.last_name AS name, e.last_bsr AS bsr, e.last_price AS price, g.price_change_pct,
       e.last_reviews AS reviews, g.review_growth_pct, r.mean_rating, s.share_pct
FROM ({LISTING_ENDPOINTS_SQL}) e
JOIN ({LISTING_GROWTH_SQL}) g ON e.asin = g.asin
JOIN (SELECT asin, round_even(AVG(rating), 2) AS mean_rating FROM {_D} d GROUP BY asin) r ON e.asin = r.asin
JOIN ({MARKET_SHARE_SQL}) s ON e.asin = s.asin
ORDER BY bsr, asin
"""

COMPETITOR_KPIS_SQL = f"""
WITH s AS ({COMPETITOR_SUMMARY_SQL}),
l AS (SELECT asin, name, bsr, share_pct FROM s ORDER BY bsr, asin LIMIT 1)
SELECT (SELECT COUNT(*) FROM s) AS listings, (SELECT asin FROM l) AS leader_asin,
       (SELECT name FROM l) AS leader_name, (SELECT bsr FROM l) AS leader_bsr,
       (SELECT share_pct FROM l) AS leader_share, (SELECT MAX(mean_rating) FROM s) AS top_rating,
       (SELECT AVG(share_pct) FROM s) AS mean_share
"""

LISTING_TRENDS_SQL = f"""
SELECT asin, date, name, bsr, price, rating, reviews FROM {_D} d
WHERE asin IN (SELECT DISTINCT asin FROM listings ORDER BY asin LIMIT 5)
ORDER BY asin, date
"""

PRICE_WAR_SIGNALS_SQL = f"""
SELECT asin, date, prev_price, price,
       round_even(100.0::DOUBLE * (price - prev_price) / prev_price, 1) AS change_pct
FROM (SELECT *, LAG(price) OVER (PARTITION BY asin ORDER BY date) AS prev_price FROM {_D} d)
WHERE price IS NOT NULL AND prev_price IS NOT NULL AND price < 0.95 * prev_price
ORDER BY asin, date
"""

MARKET_NICHES_SQL = f"""
WITH d AS (SELECT * FROM {_D} WHERE date = (SELECT max(date) FROM listings) AND bsr > 0),
w AS (SELECT unnest(list_distinct(list_transform(regexp_extract_all(name, '\\p{{L}}+'), lambda w: lower(w)))) AS word, d.* FROM d)
SELECT word, count(*) AS listings, 100 * sum(1.0 / bsr) / (SELECT sum(1.0 / bsr) FROM d) AS share_pct, median(price) AS median_price,
       CAST(median(reviews) AS DOUBLE) AS median_reviews, avg(rating) AS mean_rating
FROM w GROUP BY word
"""

PRICE_BENCHMARK_SQL = f"""
WITH p AS (SELECT product_id, price, list_distinct(list_transform(regexp_extract_all(name, '\\p{{L}}+'), lambda w: lower(w))) AS w
           FROM product_catalog),
l AS (SELECT asin, last_price, list_distinct(list_transform(regexp_extract_all(last_name, '\\p{{L}}+'), lambda w: lower(w))) AS w
      FROM ({LISTING_ENDPOINTS_SQL}) WHERE last_price IS NOT NULL),
m AS (SELECT product_id, COUNT(*) AS n, median(last_price) AS market FROM p, l
      WHERE len(list_intersect(p.w, l.w)) > 0
        AND 3 * len(list_intersect(p.w, l.w)) >= len(p.w) + len(l.w) GROUP BY 1)
SELECT p.product_id, price, COALESCE(n, 0) AS similar_listings, market AS market_price,
       100.0::DOUBLE * (price - market) / NULLIF(market, 0) AS gap_pct
FROM p LEFT JOIN m ON p.product_id = m.product_id
"""
