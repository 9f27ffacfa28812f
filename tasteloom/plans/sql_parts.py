"""DuckDB SQL expressions and CTEs shared by several jobs."""

from __future__ import annotations

COMPLETE = "user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL"
DOT = "list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[])"
BIASED_DOT = f"{DOT} + u.bias::DOUBLE + i.bias::DOUBLE"

EVENTS = "events AS (SELECT DISTINCT * FROM rating_feed)"

PREDICTIONS = f"""predictions AS (
    SELECT h.*, {DOT} AS prediction, prediction - rating AS error
    FROM heldout_ratings h JOIN user_factors u USING (user_id) JOIN item_factors i USING (item_id)
)"""

GENRES = """genres AS (
    SELECT DISTINCT item_id, lower(trim(name, ' ')) AS genre
    FROM (SELECT item_id, unnest(string_split(genres, '|')) AS name FROM movies)
    WHERE trim(name, ' ') <> ''
)"""

MEAN_RANKING = """ranking AS (
    SELECT item_id, sum(rating::DOUBLE) / count(*) AS mean_rating, count(*) AS n_ratings,
           row_number() OVER (ORDER BY sum(rating::DOUBLE) / count(*) DESC, item_id)::INT AS pos
    FROM train_ratings WHERE item_id IS NOT NULL GROUP BY item_id
)"""

ID_INDEX = """id_index AS (
    SELECT side, raw_id, row_number() OVER (PARTITION BY side ORDER BY raw_id) - 1 AS idx
    FROM (SELECT 'user' AS side, user_id AS raw_id FROM train_ratings WHERE item_id IS NOT NULL
          UNION SELECT 'item', item_id FROM train_ratings WHERE item_id IS NOT NULL)
)"""

PARSED_LINES = r"""cut_lines AS (
    SELECT *, line_no = 1 OR trim(line_text, ' ') = '' AS is_skipped,
           list_transform(string_split(line_text, ','),
                          lambda f: regexp_replace(trim(f, ' '), '^"(.*)"$', '\1')) AS fields
    FROM rating_lines
), parsed_lines AS (
    SELECT *, list_transform(fields, lambda f: CASE WHEN regexp_full_match(f, '[+-]?[0-9]+')
                                                    THEN try_cast(f AS BIGINT) END) AS whole,
           whole[1] AS user_id, whole[2] AS item_id, whole[4] AS ts,
           CASE WHEN regexp_full_match(fields[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN try_cast(fields[3] AS FLOAT) END AS rating
    FROM cut_lines
)"""


def hash32_sql(text_expr: str) -> str:
    """Build SQL for the first 32 bits of a string expression's MD5 hash."""
    return f"('0x' || substr(md5({text_expr}), 1, 8))::BIGINT"


def user_uniform_hash(salt: str, seed: str = "1004") -> str:
    """Build SQL that hashes the salt, seed and user id to a uniform value in [0, 1)."""
    return hash32_sql(f"'{salt}:' || {seed} || ':' || user_id") + " / 4294967296"


def user_fold(seed: str = "1004") -> str:
    """Build SQL that assigns each user to the train, validation or test fold."""
    hash_expr = user_uniform_hash("split", seed)
    return (
        f"if({hash_expr} < 0.6, 'train', if({hash_expr} < 0.8, 'validation', 'test'))"
    )


def magnitude_bucket(count: str) -> str:
    """Build SQL that rounds a positive count down to a power of ten, and otherwise yields 0."""
    return f"CASE WHEN {count} > 0 THEN pow(10, length({count}::VARCHAR) - 1) ELSE 0 END::BIGINT"


def splits(fraction: float, seeds: str = "[1004]") -> str:
    """Build the ``splits`` CTE: sampled users' ratings per seed, with ``split`` and ``is_cold``."""
    return f"""eligible AS (
    SELECT user_id FROM ratings
    WHERE user_id IS NOT NULL
      AND item_id IN (SELECT item_id FROM ratings GROUP BY item_id HAVING count(rating) > 50)
    GROUP BY user_id HAVING count(rating) > 50
), folds AS (
    SELECT seed, user_id, {user_fold("seed")} AS fold
    FROM (SELECT user_id, unnest({seeds}) AS seed FROM eligible)
    WHERE {user_uniform_hash("sample", "seed")} < {fraction}
), labelled AS (
    SELECT seed, user_id, item_id, rating, ts,
           CASE WHEN row_number() OVER history % 2 = 0 THEN 'train' ELSE fold END AS split
    FROM ratings JOIN folds USING (user_id) WHERE rating IS NOT NULL
    WINDOW history AS (PARTITION BY seed, user_id
                       ORDER BY item_id NULLS FIRST, ts NULLS FIRST, rating)
), splits AS (
    SELECT l.*, l.split <> 'train' AND known.item_id IS NULL AS is_cold
    FROM labelled l
    LEFT JOIN (SELECT DISTINCT seed, item_id FROM labelled WHERE split = 'train') known
           ON known.seed = l.seed AND known.item_id = l.item_id
)"""


def truth(source: str = "heldout_ratings", by: str = "split") -> str:
    """Build the ``truth`` CTE: the distinct items among each user's 100 highest-rated rows."""
    return f"""truth AS (
    SELECT DISTINCT {by}, user_id, item_id FROM {source} WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {by}, user_id ORDER BY rating DESC, item_id) <= 100
)"""


def user_scores(by: str = "split", k: str = "100") -> str:
    """Build the ``user_scores`` CTE from ``matched`` (ground truth with ``pos`` set for hits)."""
    return f"""user_scores AS (
    SELECT {by}, user_id, count(*)::INT AS n_truth, count(pos)::INT AS n_hits,
           count(pos) / {k} AS prec,
           coalesce(sum(nth / pos), 0) / least(count(*), {k}) AS ap,
           coalesce(sum(1 / log2(pos + 1)), 0) / list_sum(list_transform(
               range(1, least(count(*), {k}) + 1), lambda p: 1 / log2(p + 1))) AS ndcg
    FROM (SELECT *, row_number() OVER (PARTITION BY {by}, user_id ORDER BY pos NULLS LAST) AS nth
          FROM matched)
    GROUP BY {by}, user_id
)"""


def mean_scores(by: str = "split", k: str = "100") -> str:
    """Build a query that averages the ranking metrics in ``user_scores`` per group."""
    return f"""SELECT {by}, count(*) AS n_users,
       avg(prec) AS precision_at_{k}, avg(ap) AS map_at_{k}, avg(ndcg) AS ndcg_at_{k}
FROM user_scores GROUP BY {by}"""


def top_100(cte_name: str, scores_sql: str, unseen: bool = False) -> str:
    """Build a CTE of each user's top 100 rows from a query of user_id, item_id and score."""
    anti_join = "ANTI JOIN train_ratings USING (user_id, item_id)" if unseen else ""
    return f"""{cte_name} AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS pos,
           item_id, score
    FROM ({scores_sql}) scored {anti_join} QUALIFY pos <= 100
)"""


def factor_scores(score_expr: str) -> str:
    """Build a query that scores every user-item pair with the saved model."""
    return f"SELECT user_id, item_id, {score_expr} AS score FROM user_factors u, item_factors i"
