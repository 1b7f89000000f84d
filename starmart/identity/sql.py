"""DuckDB reference queries for the identity resolution jobs, using all-pairs comparison."""

from starmart.cleaning.sql import CLEAN_USER_PROFILES
from starmart.functions.sql import customer_id_sql, extract_digits_sql, with_ctes


def _connected_components_sql(group_col: str, users: str, pairs: str) -> str:
    return with_ctes(
        f"""
        WITH RECURSIVE reachable(user_id, other) AS (
            SELECT user_id, user_id FROM users
            UNION
            SELECT r.user_id, p.other FROM reachable r JOIN pairs p ON p.user_id = r.other)
        SELECT user_id, min(other) AS {group_col}, count(*) AS group_size FROM reachable GROUP BY 1""",
        users=users,
        pairs=pairs,
    )


LINKED_ACCOUNTS = _connected_components_sql(
    "group_id",
    users=f"""
    SELECT {customer_id_sql("user_id")} AS user_id, nullif(device_address, '') AS device,
           nullif({extract_digits_sql("credit_card_number")}, '') AS card
    FROM user_exports WHERE user_id IS NOT NULL""",
    pairs="""
    SELECT a.user_id, b.user_id AS other FROM users a JOIN users b USING (device)
    UNION
    SELECT a.user_id, b.user_id FROM users a JOIN users b USING (card)""",
)

MASTER_USERS = _connected_components_sql(
    "master_user_id",
    users=f"""
    SELECT user_id, lower(name) AS name, city, TRY_CAST(left(birthdate, 10) AS DATE) AS born
    FROM ({CLEAN_USER_PROFILES}) WHERE user_id IS NOT NULL""",
    # DuckDB's edit distance is byte-based, so first map each pair's characters to single bytes.
    pairs="""
    SELECT user_id, other
    FROM (SELECT a.user_id, b.user_id AS other, a.name AS one, b.name AS two,
                 array_to_string(list_distinct(string_split(one || two || ' ', '')), '') AS used,
                 array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS narrow
          FROM users a JOIN users b USING (born, city))
    WHERE levenshtein(translate(one, used, narrow), translate(two, used, narrow)) <= 2""",
)
