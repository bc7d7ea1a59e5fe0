"""URL allowlists and blocklists, with each pattern rule indexed by its rarest literal token.

URLs are tokenized and equi-joined to candidate rules on token, so only the candidates' regular
expressions are evaluated. Cost scales with the number of candidates rather than URLs times rules, and
the rule list can be any size. Only DataFrame operations are used.

A rule is a host and a path prefix, such as ``example.org/ads/``. It matches that host and its
subdomains. ``*`` matches any characters within the host or the path, a trailing ``$`` anchors the
end of the path, and a rule without a path matches every path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelbook.llm.columns import ascii_lower, unique_column_name, with_struct_fields
from parcelbook.storage.scratch import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"[A-Za-z0-9]+"
# Skip tokens adjacent to a wildcard or a rule's unanchored end: they may be only part of a URL token.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Added to every URL's tokens. Rules without a whole token are indexed under it.
_CATCH_ALL_TOKEN = ""


def filter_urls(
    df: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule``, and the resulting ``verdict``.

    ``rules`` has the columns ``rule`` and ``verdict``; rows with a null in either are ignored. The
    longest matching rule applies. Ties prefer ``block`` over ``allow``, then the rule that sorts
    last. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host follows the first ``://``, includes any userinfo and port, and is ASCII-lowercased. A URL that
    is null or has no ``://`` gets an empty host and path. Each distinct host and path is evaluated once.
    """
    parts = [
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    ]
    parsed = with_struct_fields(
        df, F.struct(ascii_lower(parts[0]).alias("host"), parts[1].alias("path"))
    )
    targets = materialize(
        parsed.select(F.concat("host", "path").alias("target")).distinct()
    )

    matches = find_candidate_rules(targets, rules).where(
        F.regexp_like("target", "pattern")
    )
    best_matches = matches.groupBy("target").agg(
        F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best")
    )
    temp_col = unique_column_name(parsed, "winner")
    best_match = F.col(temp_col)
    best_matches = materialize(
        best_matches.select(
            F.struct("target", "best.rule", "best.verdict").alias(temp_col)
        )
    )

    joined = parsed.join(
        best_matches, F.concat("host", "path") == best_match["target"], "left"
    )
    verdict = F.coalesce(best_match["verdict"], F.lit(default))
    return with_struct_fields(
        joined, F.struct(best_match["rule"].alias("rule"), verdict.alias("verdict"))
    ).drop(temp_col)


def find_candidate_rules(targets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``target`` (host plus path) to the rules indexed under any of its tokens.

    Each rule is indexed under whichever of its whole tokens occurs in the fewest targets.
    """
    target_tokens = F.array_distinct(
        F.regexp_extract_all("target", F.lit(_TOKEN_PATTERN), 0)
    )
    tokens = targets.select(
        "target",
        F.explode(F.array_append(target_tokens, _CATCH_ALL_TOKEN)).alias("token"),
    )
    rule_tokens = (
        _compile_rules(rules)
        .withColumn("token", F.explode_outer("tokens"))
        .fillna(_CATCH_ALL_TOKEN, ["token"])
    )
    rarest_token = F.min(F.struct(F.zeroifnull("count"), "token"))["token"].alias(
        "token"
    )
    with_counts = rule_tokens.join(tokens.groupBy("token").count(), "token", "left")
    return tokens.join(
        materialize(
            with_counts.groupBy("rule", "verdict", "pattern").agg(rarest_token)
        ),
        "token",
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return each rule with its regex ``pattern`` and its whole ``tokens``."""

    def glob_to_regex(glob: Column, wildcard: str) -> Column:
        return F.replace(
            F.regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0"),
            F.lit("*"),
            F.lit(wildcard),
        )

    host = ascii_lower(F.substring_index("rule", "/", 1))
    path = F.regexp_extract("rule", r"(?s)/.*", 0)
    end_anchor = (
        F.when(path == "", r"(?:/|\z)").when(path.endswith("$"), r"\z").otherwise("")
    )
    host_pattern = F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), glob_to_regex(host, "[^/]*"))
    pattern = F.concat(
        host_pattern,
        glob_to_regex(F.regexp_replace(path, r"\$\z", ""), ".*"),
        end_anchor,
    )
    tokens = F.regexp_extract_all(
        F.concat(host, F.lit("/"), path), F.lit(_WHOLE_TOKEN_PATTERN), 0
    )
    return (
        rules.select("rule", "verdict")
        .dropna()
        .withColumns({"pattern": pattern, "tokens": tokens})
    )
