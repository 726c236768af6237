"""DuckDB SQL for the expected results of the retail queries."""

_TOTAL_PRICE = (
    "coalesce(sum(o_totalprice) FILTER (isfinite(o_totalprice)), 0) AS total_price"
)

REVENUE_BY_REGION = """
    SELECT r_name AS region_name, p_type AS part_type, year(o_orderdate)::int AS order_year, count(*) AS line_count,
           count(DISTINCT o_orderkey) AS order_count,
           coalesce(sum(l_extendedprice * (1 - l_discount))
                    FILTER (isfinite(l_extendedprice) AND isfinite(l_discount)), 0) AS revenue
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    JOIN part ON p_partkey = l_partkey
    JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
    JOIN region ON r_regionkey = n_regionkey
    GROUP BY ALL
"""

ORDERS_BY_STATUS = f"""
    SELECT o_orderstatus AS order_status, o_orderpriority AS order_priority, count(*) AS order_count,
           count(DISTINCT o_custkey) AS customer_count, {_TOTAL_PRICE},
           avg(o_totalprice) FILTER (isfinite(o_totalprice)) AS avg_price
    FROM orders
    GROUP BY ALL
"""

CUSTOMER_TOTALS = f"""
    SELECT o_custkey AS customer_key, count(*) AS order_count, {_TOTAL_PRICE}, max(o_orderdate) AS last_order_at,
           CASE count(*) FILTER (o_orderdate < '2001-01-01') WHEN 0 THEN 'inserted' WHEN count(*) THEN 'kept'
                ELSE 'updated' END AS refresh_action
    FROM orders
    WHERE o_custkey IS NOT NULL
    GROUP BY o_custkey
"""

ORDERS_BY_NATION = f"""
    SELECT n_name AS nation_name, c_mktsegment AS segment, count(*) AS order_count,
           count(DISTINCT c_custkey) AS customer_count, {_TOTAL_PRICE}
    FROM orders LEFT JOIN customer ON c_custkey = o_custkey LEFT JOIN nation ON n_nationkey = c_nationkey
    GROUP BY ALL
"""

DATABASE_CUSTOMERS = "SELECT c_custkey, c_name, c_nationkey, c_mktsegment FROM customer"
