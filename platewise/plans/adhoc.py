"""Ad-hoc read-only SQL over the silver tables and gold views.

The tables are registered as temporary views of this session only. Anything but
a query over these views is refused before it is run.
"""

from __future__ import annotations

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from platewise.operators.silver import Silver

VIEWS = ("locations", "orders", "order_items", "ai_orders", "ai_order_items")
# Parts of a parsed query that only read.
PLAN_NODES = frozenset("""
    Project Filter Aggregate UnresolvedHaving Distinct Deduplicate Sort GlobalLimit LocalLimit Offset Join LateralJoin Generate
    Union Intersect Except SubqueryAlias UnresolvedSubqueryColumnAliases UnresolvedRelation UnresolvedWith UnresolvedInlineTable OneRowRelation
""".split())
# Functions for sales questions. None of them reads files or settings, or calls other code.
FUNCTIONS = frozenset("""
    count sum avg mean min max median mode percentile percentile_approx approx_percentile approx_count_distinct stddev stddev_pop stddev_samp
    variance var_pop var_samp corr count_if max_by min_by any_value first last first_value last_value every some bool_and bool_or
    collect_list collect_set array_agg listagg string_agg grouping grouping_id
    row_number rank dense_rank percent_rank cume_dist ntile lag lead nth_value
    abs ceil ceiling floor round bround sign sqrt power pow exp ln log log10 log2 mod pmod greatest least div try_divide try_add try_subtract try_multiply
    coalesce nullif ifnull nvl nvl2 if isnull isnotnull isnan nanvl
    lower upper lcase ucase initcap trim ltrim rtrim btrim length char_length character_length concat concat_ws substr substring left right lpad rpad
    replace translate split split_part instr locate position startswith endswith contains like ilike rlike regexp regexp_like regexp_extract regexp_replace regexp_count
    cast try_cast string int bigint double decimal date timestamp boolean to_number try_to_number to_char format_number
    current_date current_timestamp now date_add date_sub dateadd datediff date_diff months_between add_months last_day next_day trunc date_trunc date_part extract
    year quarter month week weekofyear weekday dayofweek day dayofmonth dayofyear hour minute second dayname monthname date_format
    to_date to_timestamp try_to_timestamp make_date make_timestamp from_utc_timestamp to_utc_timestamp unix_timestamp from_unixtime
    array struct named_struct map size cardinality explode explode_outer posexplode inline sequence array_contains element_at sort_array array_join
    not and or in
""".split())
# The flagship question, as a user would type it.
DEFAULT_QUESTION = """
SELECT location_name, SUM(total_amount) AS revenue, COUNT(*) AS orders
FROM ai_orders
WHERE status = 'completed'
GROUP BY location_name
ORDER BY revenue DESC, location_name
"""


def register_views(spark: SparkSession, silver: Silver) -> None:
    """Expose locations, orders, order_items, ai_orders and ai_order_items to SQL."""
    silver.locations.createOrReplaceTempView("locations")
    silver.orders.createOrReplaceTempView("orders")
    silver.order_items.createOrReplaceTempView("order_items")
    silver.gold_orders.createOrReplaceTempView("ai_orders")
    silver.gold_order_items.createOrReplaceTempView("ai_order_items")


def _each(items) -> list:
    return [items.apply(i) for i in range(items.size())]


def _check_expression(expression, names: frozenset[str], is_subquery) -> None:
    if expression.getClass().getSimpleName() == "UnresolvedFunction":
        function = ".".join(_each(expression.nameParts())).lower()
        if function not in FUNCTIONS:
            raise ValueError(f"refused query: the function {function} can't be used")
    if is_subquery(expression):
        _check_plan(expression.plan(), names, is_subquery)
    for child in _each(expression.children()):
        _check_expression(child, names, is_subquery)


def _check_plan(plan, names: frozenset[str], is_subquery) -> None:
    """Refuse a plan with a node, function or relation that isn't known; ``names`` are the relations in scope."""
    kind = plan.getClass().getSimpleName()
    if kind not in PLAN_NODES:
        raise ValueError(f"refused query: only SELECT and WITH queries can be run, not {kind}")
    if kind == "UnresolvedRelation":
        relation = ".".join(_each(plan.multipartIdentifier())).lower()
        if relation not in names:
            raise ValueError(f"refused query: it reads {relation}")
    if kind == "UnresolvedWith":
        for relation in _each(plan.cteRelations()):
            _check_plan(relation._2(), names, is_subquery)
            names |= {relation._1().lower()}
    for expression in _each(plan.expressions()):
        _check_expression(expression, names, is_subquery)
    for child in _each(plan.children()):
        _check_plan(child, names, is_subquery)


def check_query(spark: SparkSession, sql: str) -> None:
    """Refuse anything but a query over the five views made of known parts.

    Spark's own parser gives the parts, so a file read by path is seen as what it
    is and words inside literals don't matter. A statement that writes, and a
    function that runs other code, are unknown parts like any other.
    """
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)
    except ParseException as error:
        raise ValueError("refused query: it isn't one valid SQL statement") from error
    subquery = spark._jvm.java.lang.Class.forName("org.apache.spark.sql.catalyst.expressions.SubqueryExpression")
    _check_plan(plan, frozenset(VIEWS), subquery.isInstance)


def run_read_only(spark: SparkSession, silver: Silver, sql: str) -> DataFrame:
    """Run ``sql`` over the registered views after the check."""
    check_query(spark, sql)
    register_views(spark, silver)
    return spark.sql(sql)
