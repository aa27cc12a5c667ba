"""The encoders written as portable SQL, for reference queries run by DuckDB.

Each function returns a SQL expression over a column name. These mirror
``sylva.functions.encoders`` rule for rule and exist so the jobs can be
checked against an independent engine.
"""

from __future__ import annotations

LENIENT_INT = r"^([+-]?[0-9]+)([.][0-9]*)?$"


def lenient_int(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '{LENIENT_INT}', 1), '') AS INTEGER)"


def strict_int(c: str, t: str = "INTEGER") -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS {t}) END)"


def clean_star_rating(c: str = "star_rating") -> str:
    return f"(CASE WHEN {lenient_int(c)} > 0 THEN {lenient_int(c)} ELSE 0 END)"


def flag_helpful_votes(c: str = "helpful_votes") -> str:
    return f"COALESCE({lenient_int(c)} > 2, false)"


def flag_yes(c: str) -> str:
    return f"COALESCE({c} = 'Y', false)"


def word_count(c: str = "review_body") -> str:
    return f"len(string_split({c}, ' '))"


def bucket_word_count(c: str = "review_body") -> str:
    n = word_count(c)
    return f"(CASE WHEN {n} > 99 THEN 'Long' WHEN {n} > 4 THEN 'Medium' ELSE 'Short' END)"


def label_helpful_ratio(h: str = "helpful_votes", t: str = "total_votes") -> str:
    return f"COALESCE(TRY_CAST(trim({h}) AS DOUBLE) / NULLIF(TRY_CAST(trim({t}) AS DOUBLE), 0) >= 0.75, false)"


def encode_helpful(c: str = "helpful_votes") -> str:
    n = strict_int(c)
    return f"(CASE WHEN {n} > 4 THEN 'Yes' WHEN {n} <= 4 THEN 'No' END)"


def encode_yes_no(c: str) -> str:
    return f"(CASE WHEN {c} = 'Y' THEN 'Yes' ELSE 'No' END)"


def bucket_char_length(c: str = "review_body") -> str:
    return f"(CASE WHEN length({c}) >= 101 THEN 'Long' WHEN length({c}) >= 4 THEN 'Medium' ELSE 'Short' END)"


def review_features(keep: str = "review_id, exported_at") -> str:
    """SELECT list of the training encoding, after ``keep``."""
    cols = [
        f"{clean_star_rating()} AS star_rating",
        f"{flag_helpful_votes()} AS helpful_votes",
        f"{flag_yes('vine')} AS vine",
        f"{flag_yes('verified_purchase')} AS verified_purchase",
        f"{bucket_word_count()} AS review_body",
        f"{label_helpful_ratio()} AS target",
    ]
    return ", ".join(([keep] if keep else []) + cols)


def features_cte(keep: str = "review_id, exported_at") -> str:
    return f"feat AS (SELECT {review_features(keep)} FROM product_reviews)"


def current_features_cte(keep: str = "review_id, exported_at") -> str:
    """Features of the latest version of each review."""
    return (
        f"feat AS (SELECT {review_features(keep)} FROM product_reviews "
        "QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY exported_at DESC) = 1)"
    )


ATTRIBUTES = ["star_rating", "helpful_votes", "vine", "verified_purchase", "review_body"]


def long_cte(attributes=ATTRIBUTES, source: str = "feat", extra: str = "target") -> str:
    """One row per input row and attribute: attribute, position, value (text)."""
    parts = [
        f"SELECT '{a}' AS attribute, {i} AS position, CAST({a} AS VARCHAR) AS value{', ' + extra if extra else ''} FROM {source}"
        for i, a in enumerate(attributes)
    ]
    return "long AS (" + " UNION ALL ".join(parts) + ")"


def gains_sql(group: str = "", attributes=ATTRIBUTES, source: str = "feat", target: str = "target") -> str:
    """Entropy, conditional entropy and gain per (group, attribute) from ``source``."""
    g = f"{group}, " if group else ""
    parts = [
        f"SELECT {g}'{a}' AS attribute, {i} AS position, CAST({a} AS VARCHAR) AS value, {target} AS t FROM {source}"
        for i, a in enumerate(attributes)
    ]
    return f"""
    long AS ({" UNION ALL ".join(parts)}),
    cells AS (SELECT {g}attribute, position, value, t, count(*) AS n_vc FROM long GROUP BY ALL),
    w AS (SELECT *,
                 sum(n_vc) OVER (PARTITION BY {g}attribute, position, value) AS n_v,
                 sum(n_vc) OVER (PARTITION BY {g}attribute, position, t) AS n_c,
                 sum(n_vc) OVER (PARTITION BY {g}attribute, position) AS n
          FROM cells),
    ce AS (SELECT {g}attribute, position, max(n) AS n, -sum((n_vc / n) * log2(n_vc / n_v)) AS conditional_entropy
           FROM w GROUP BY ALL),
    h AS (SELECT {g}attribute, position, -sum((n_c / n) * log2(n_c / n)) AS target_entropy
          FROM (SELECT DISTINCT {g}attribute, position, t, n_c, n FROM w) GROUP BY ALL),
    gains AS (SELECT {g}attribute, position, CAST(n AS BIGINT) AS n_rows, target_entropy, conditional_entropy,
                     greatest(target_entropy - conditional_entropy, 0.0) AS gain
              FROM ce JOIN h USING ({g}attribute, position))
    """


def id3_sql(
    rows_sql: str,
    attributes: list[str],
    target: str,
    domains_sql: str,
    *,
    group: str | None = None,
    declared_order: bool = False,
    default_label: str = "NULL",
    levels: int | None = None,
    min_rows: int = 2,
) -> str:
    """The ID3 node table as SQL: one block of CTEs per tree level, unrolled.

    ``rows_sql`` yields the attribute columns (as text) and the target;
    ``domains_sql`` yields ``attribute, value``. Each level computes node
    sizes, classes and majorities, the best free attribute (or the first free
    one), the decisions, the children of split nodes and the rows routed to
    them. Output columns follow the trained node table.
    """
    levels = len(attributes) + 1 if levels is None else levels
    g = f"{group}, " if group else ""
    pick = " ".join(f"WHEN '{a}' THEN r.{a}" for a in attributes)
    ctes = [
        f"dom AS MATERIALIZED (SELECT DISTINCT attribute, value FROM ({domains_sql}))",
        f"r0 AS MATERIALIZED (SELECT {g}'' AS path, '|' AS used, {', '.join(attributes)}, {target} AS t "
        f"FROM ({rows_sql}) WHERE {target} IS NOT NULL)",
    ]
    if group:
        ctes.append(
            f"n0 AS MATERIALIZED (SELECT DISTINCT {group}, '' AS path, CAST(NULL AS VARCHAR) AS parent_path, 0 AS depth, "
            "CAST(NULL AS VARCHAR) AS branch_value, '|' AS used FROM r0)"
        )
    else:
        ctes.append(
            "n0 AS MATERIALIZED (SELECT '' AS path, CAST(NULL AS VARCHAR) AS parent_path, 0 AS depth, "
            "CAST(NULL AS VARCHAR) AS branch_value, '|' AS used)"
        )
    all_used = " AND ".join(f"position('|{a}|' IN n.used) > 0" for a in attributes) or "true"
    for L in range(levels):
        ctes.append(f"c{L} AS MATERIALIZED (SELECT {g}path, t, count(*) AS n FROM r{L} GROUP BY ALL)")
        ctes.append(
            f"s{L} AS MATERIALIZED (SELECT {g}path, sum(n) AS n, count(*) AS k, arg_min(t, (-n, t)) AS maj FROM c{L} GROUP BY ALL)"
        )
        if declared_order or not attributes:
            first = " ".join(f"WHEN position('|{a}|' IN used) = 0 THEN '{a}'" for a in attributes)
            best = f"CASE {first} END" if attributes else "CAST(NULL AS VARCHAR)"
            ctes.append(f"b{L} AS MATERIALIZED (SELECT {g}path, {best} AS best FROM n{L})")
        else:
            long = " UNION ALL ".join(
                f"SELECT {g}path, '{a}' AS attribute, {i} AS position, {a} AS value, t FROM r{L} "
                f"WHERE position('|{a}|' IN used) = 0"
                for i, a in enumerate(attributes)
            )
            ctes.append(
                f"w{L} AS MATERIALIZED (SELECT *, "
                f"sum(n_vc) OVER (PARTITION BY {g}path, attribute, value) AS n_v, "
                f"sum(n_vc) OVER (PARTITION BY {g}path, attribute, t) AS n_c, "
                f"sum(n_vc) OVER (PARTITION BY {g}path, attribute) AS nn "
                f"FROM (SELECT {g}path, attribute, position, value, t, count(*) AS n_vc FROM ({long}) GROUP BY ALL))"
            )
            ctes.append(
                f"g{L} AS MATERIALIZED (SELECT {g}path, attribute, position, greatest(h - ce, 0.0) AS gain FROM "
                f"(SELECT {g}path, attribute, position, -sum((n_vc / nn) * log2(n_vc / n_v)) AS ce FROM w{L} GROUP BY ALL) "
                f"JOIN (SELECT {g}path, attribute, position, -sum((n_c / nn) * log2(n_c / nn)) AS h "
                f"FROM (SELECT DISTINCT {g}path, attribute, position, t, n_c, nn FROM w{L}) GROUP BY ALL) "
                f"USING ({g}path, attribute, position))"
            )
            ctes.append(
                f"b{L} AS MATERIALIZED (SELECT {g}path, arg_max(attribute, (round(gain, 9), -position)) AS best "
                f"FROM g{L} GROUP BY ALL)"
            )
        leaf = f"(coalesce(s.n, 0) < {min_rows} OR ({all_used}) OR s.k = 1 OR b.best IS NULL)"
        ctes.append(
            f"d{L} AS MATERIALIZED (SELECT {''.join('n.' + group + ', ' if group else '')}n.path, n.parent_path, n.depth, n.branch_value, n.used, "
            f"CASE WHEN NOT {leaf} THEN b.best END AS split_attribute, "
            f"CASE WHEN {leaf} THEN CASE WHEN coalesce(s.n, 0) = 0 THEN {default_label} ELSE CAST(s.maj AS VARCHAR) END END AS label, "
            f"CAST(coalesce(s.n, 0) AS BIGINT) AS n_rows "
            f"FROM n{L} n LEFT JOIN s{L} s USING ({g}path) LEFT JOIN b{L} b USING ({g}path))"
        )
        ctes.append(
            f"n{L + 1} AS MATERIALIZED (SELECT {''.join('d.' + group + ', ' if group else '')}d.path || '/' || d.split_attribute || '=' || m.value AS path, "
            f"d.path AS parent_path, {L + 1} AS depth, m.value AS branch_value, d.used || d.split_attribute || '|' AS used "
            f"FROM d{L} d JOIN dom m ON m.attribute = d.split_attribute)"
        )
        ctes.append(
            f"r{L + 1} AS MATERIALIZED (SELECT {''.join('r.' + group + ', ' if group else '')}r.path || '/' || d.split_attribute || '=' || "
            f"(CASE d.split_attribute {pick} END) AS path, d.used || d.split_attribute || '|' AS used, "
            f"{', '.join('r.' + a for a in attributes)}, r.t FROM r{L} r JOIN d{L} d USING ({g}path) "
            f"JOIN dom m ON m.attribute = d.split_attribute AND m.value = (CASE d.split_attribute {pick} END))"
        )
    union = " UNION ALL ".join(
        f"SELECT {g}path, parent_path, CAST(depth AS INTEGER) AS depth, branch_value, split_attribute, label, n_rows FROM d{L}"
        for L in range(levels)
    )
    return "WITH " + ", ".join(ctes) + " " + union


def route_sql(rows_sql: str, tree_sql: str, attributes: list[str], key: str, group: str | None = None) -> str:
    """Walk each row of ``rows_sql`` down a path-keyed tree; one row per input row and stopping path.

    Output: ``key``, the row's other columns are not kept; ``path``, ``at_leaf``, ``label``.
    """
    gj = f"AND t.{group} = w.{group} " if group else ""
    g = f"{group}, " if group else ""
    wg = f"w.{group}, " if group else ""
    pick = " ".join(f"WHEN '{a}' THEN w.{a}" for a in attributes)
    return f"""
    tree AS MATERIALIZED ({tree_sql}),
    walk AS (
        SELECT {key}, {g}'' AS path, 0 AS depth, {', '.join(attributes)} FROM ({rows_sql})
        UNION ALL
        SELECT w.{key}, {wg}c.path, w.depth + 1, {', '.join('w.' + a for a in attributes)}
        FROM walk w JOIN tree t ON t.path = w.path {gj}AND t.split_attribute IS NOT NULL
        JOIN tree c ON c.path = w.path || '/' || t.split_attribute || '=' || (CASE t.split_attribute {pick} END)
             {gj.replace('t.', 'c.')}
    ),
    stops AS (SELECT {key}, {g}arg_max(path, depth) AS path FROM walk GROUP BY ALL),
    routed AS (SELECT s.{key}, {''.join('s.' + group + ', ' if group else '')}s.path, t.split_attribute IS NULL AS at_leaf, t.label
               FROM stops s JOIN tree t ON t.path = s.path {gj.replace('w.', 's.')})"""
