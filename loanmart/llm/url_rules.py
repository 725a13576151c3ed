"""Allow and block rules for pages, spread over equivalent addresses.

A rule decides every address of its host, subdomains and path prefix; the longest fitting rule
wins. Pages that no rule fits follow the pages they are the same as: redirects, canonical links
and addresses that differ only in scheme, ``www.``/``m.``, fragment, query or page suffix join
pages into groups (connected components). A group with an allowed member is allowed, else one with
a blocked member is blocked, else its pages are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.operators.components import components

#: (verdict, host and path prefix).
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z in lower case) and path of an address; both empty without '://'."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def _address(url: F.Column) -> F.Column:
    """What equivalent addresses share: host without www. or m., path without suffix or last slash."""
    host, path = host_and_path(url)
    return F.when(host != "", F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(\.html?|/index\.html?|/)$", "")))


def _resolved(link: F.Column) -> F.Column:
    """A link as a full address, from the columns host and path of its page; null if it has no host."""
    target = F.regexp_extract(link, r"^[^?#]*", 0)
    folder = F.regexp_replace(F.when(F.col("path") == "", "/").otherwise(F.col("path")), r"[^/]*$", "")
    whole = F.when(target == "", F.col("path")).when(F.startswith(target, F.lit("/")), target).otherwise(F.concat(folder, target))
    plain = F.aggregate(F.split(whole, "/"), F.array().cast("array<string>"), lambda done, part: F.when(part == ".", done).when(
        part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(part))))
    return (F.when(link == "", None).when(F.regexp_like(link, F.lit(r"^[A-Za-z][A-Za-z0-9+.-]*:")), link)
            .when(F.startswith(link, F.lit("//")), F.concat(F.lit("http:"), link))
            .when(F.col("host") != "", F.concat(F.lit("http://"), "host", F.array_join(plain, "/"))))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """page_id, url, host, path, rule (null if none fits) and verdict (allow or block) per page.

    ``html`` may be null; its canonical link and its refresh target link the page to another
    address, which may be relative to the page's own. A null or malformed url has an empty host and path, fits no rule and is allowed unless
    its html links it to a blocked page. Repeated urls share their verdict. Rules of equal length
    count in the given order.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", "url", "html", host.alias("host"), path.alias("path"))
    rule = verdict = None
    for decision, name in sorted(rules, key=lambda r: -len(r[1])):
        rule_host, _, rest = name.partition("/")
        fits = ((F.col("host") == rule_host) | F.endswith("host", F.lit(f".{rule_host}"))) & F.startswith("path", F.lit(f"/{rest}"))
        rule = F.when(fits, name) if rule is None else rule.when(fits, name)
        verdict = F.when(fits, decision) if verdict is None else verdict.when(fits, decision)
    judged = judged.withColumn("rule", rule if rules else F.lit(None).cast("string")).withColumn("decided", verdict if rules else F.lit(None).cast("string"))

    tag = lambda pattern, inner: F.regexp_extract(F.regexp_extract("html", f"(?is)<{pattern}[^>]*>", 0), inner, 1)
    canonical = tag(r"link\b[^>]*\brel\s*=\s*[\"']?canonical\b", r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)")
    refresh = tag(r"meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b", r"(?is)\burl\s*=\s*([^\"'\s>]+)")
    own = F.coalesce(_address(F.col("url")), F.concat(F.lit("page:"), F.col("page_id").cast("string")))
    judged = judged.withColumn("own", own)
    edges = judged.select("own", "host", "path", F.explode(F.array(canonical, refresh)).alias("to")).select(
        F.col("own").alias("a"), _address(_resolved(F.col("to"))).alias("b"))
    groups = components(edges.where("b is not null and a != b"))
    judged = judged.drop("html").join(groups.withColumnRenamed("node", "own"), "own", "left").withColumn("group", F.coalesce("component", "own"))
    decisions = judged.where("decided is not null").groupBy("group").agg(F.min("decided").alias("spread"))
    return judged.join(decisions, "group", "left").select(
        "page_id", "url", "host", "path", "rule", F.coalesce("decided", "spread", F.lit("allow")).alias("verdict"))
