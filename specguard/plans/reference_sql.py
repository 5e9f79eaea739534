"""Reference SQL (DuckDB dialect) stating what the batch queries return, for tests.

Each constant reads the tables as views named after them (``order_lines``,
``new_order_lines``, ``score_requests``, ...) and uses the same defaults as
:mod:`specguard.plans.queries` (latest history day, whole history range). The SQL is a
plain brute-force statement of each result - window by window, key by key - and is only
used to check the Spark jobs on small data.
"""

from __future__ import annotations

# Typed order lines: strict time parse, number casts, derived columns.
TYPED_LINES_CTE = r"""
raw_ts AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM order_lines
),
typed AS (
  SELECT order_code, item_pk, ts, CAST(ts AS DATE) AS date, strftime(ts, '%H:%M:%S') AS time,
         epoch(ts) / 86400.0 AS timeutc, paymentmodes, paymentstatus, email_account, email_delivery,
         user_id, phone_delivery, ward, ip_address, loyalty_account, loyalty_number, sales_application,
         order_customer_type, order_status, offer_code, code2_main, code5_main, aff_partnername,
         TRY_CAST(trim(p_quantity, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) AS p_quantity,
         coalesce(aff_commission, 0.0) AS aff_commission, offer_final_price, offer_price,
         offer_price - offer_final_price AS discount_amount,
         offer_final_price * coalesce(aff_commission, 0.0) / 100.0 AS aff_est_cost,
         p_subtotal, p_totalprice, p_totalorderamount, fraud_check
  FROM raw_ts WHERE ts IS NOT NULL
)
"""

_AS_OF = "params AS (SELECT max(date) AS as_of, min(date) AS first_day FROM typed)"
_WIN = "win AS (SELECT t.* FROM typed t, params p WHERE t.date BETWEEN p.as_of - 30 AND p.as_of)"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


_PAY = """CASE WHEN {c} LIKE 'DISCOUNT%' THEN 'DISCOUNT' WHEN {c} LIKE 'Tra gop%' THEN 'TRA_GOP'
  WHEN {c} LIKE 'INVOICE%' THEN 'INVOICE' WHEN {c} LIKE '%NAPAS%' THEN 'NAPAS'
  WHEN {c} LIKE 'EWallet%' THEN 'EWALLET' WHEN {c} LIKE '%ONEPAY%' THEN 'ONEPAY' ELSE {c} END"""

TYPED_ORDER_LINES_SQL = _with(TYPED_LINES_CTE) + "\nSELECT * FROM typed"

PARSE_ORDER_DATE_SQL = _with(TYPED_LINES_CTE) + """
SELECT order_code, item_pk, order_date AS raw_order_date,
       CASE WHEN order_date IS NULL THEN 'null' ELSE 'format' END AS reason
FROM raw_ts WHERE ts IS NULL"""

PAYMENT_GROUP_SQL = f"""
SELECT paymentmodes, {_PAY.format(c='paymentmodes')} AS payment_group
FROM (SELECT DISTINCT paymentmodes FROM order_lines)"""

_DN = "(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))"

ORDER_MEASURES_SQL = _with(TYPED_LINES_CTE) + f"""
SELECT order_code, coalesce(sum(p_quantity), 0.0) AS p_quantity, avg(aff_commission) AS aff_commission,
       avg(offer_final_price) AS offer_final_price, avg(offer_price) AS offer_price,
       coalesce(sum(discount_amount), 0.0) AS discount_amount, coalesce(sum(aff_est_cost), 0.0) AS aff_est_cost,
       avg(p_subtotal) AS p_subtotal, avg(p_totalprice) AS p_totalprice,
       avg(p_totalorderamount) AS p_totalorderamount,
       {_DN.format(c='offer_code')} AS n_offer_code, {_DN.format(c='code2_main')} AS n_code2_main,
       {_DN.format(c='code5_main')} AS n_code5_main
FROM typed GROUP BY order_code"""

AFF_COMMISSION_FEE_SQL = _with(TYPED_LINES_CTE) + """
SELECT order_code, c AS aff_est_cost, a AS p_totalorderamount,
       CASE WHEN a IS NULL OR a = 0 THEN 0.0 ELSE c * 100.0 / a END AS aff_commission_fee
FROM (SELECT order_code, coalesce(sum(aff_est_cost), 0.0) AS c, avg(p_totalorderamount) AS a
      FROM typed GROUP BY order_code)"""

ORDER_FLAGS_SQL = _with(TYPED_LINES_CTE, """
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_code ORDER BY ts, item_pk) AS rn FROM typed)
  WHERE rn = 1
),
cost AS (SELECT order_code, coalesce(sum(aff_est_cost), 0.0) AS c FROM typed GROUP BY order_code)
""") + f"""
SELECT f.order_code, {_PAY.format(c='f.paymentmodes')} AS payment_group,
       CASE WHEN f.loyalty_account = f.loyalty_number THEN 1 ELSE 0 END AS is_loyalty_match,
       CASE WHEN c.c > 0 THEN 1 ELSE 0 END AS is_aff_use,
       CASE WHEN lower(f.email_account) = lower(f.email_delivery) THEN 1 ELSE 0 END AS is_match_email,
       CASE WHEN contains(lower(f.email_account), 'kestrelmart') THEN 1 ELSE 0 END AS is_internal_email_account
FROM firsts f JOIN cost c USING (order_code)"""

_DIMS = ("order_code, ts, paymentmodes, paymentstatus, email_account, user_id, phone_delivery, "
         "email_delivery, ward, loyalty_account, loyalty_number, sales_application, ip_address, "
         "fraud_check, date, time")

DISTINCT_DIMS_SQL = _with(TYPED_LINES_CTE) + f"\nSELECT DISTINCT {_DIMS} FROM typed"

DIM_CONSISTENCY_SQL = _with(TYPED_LINES_CTE) + f"""
SELECT order_code, count(*) AS n_variants FROM (SELECT DISTINCT {_DIMS} FROM typed)
GROUP BY order_code HAVING count(*) > 1"""

PARTNER_SPEND_SQL = _with(TYPED_LINES_CTE) + """
SELECT order_code, aff_partnername, coalesce(sum(aff_est_cost), 0.0) AS cost
FROM typed WHERE aff_partnername IS NOT NULL GROUP BY order_code, aff_partnername"""

DOMINANT_PARTNER_SQL = _with(TYPED_LINES_CTE, """
spend AS (SELECT order_code, aff_partnername, coalesce(sum(aff_est_cost), 0.0) AS cost
          FROM typed WHERE aff_partnername IS NOT NULL GROUP BY order_code, aff_partnername)
""") + """
SELECT order_code, aff_partnername, cost FROM (
  SELECT *, row_number() OVER (PARTITION BY order_code ORDER BY cost DESC, aff_partnername COLLATE "C") AS rn
  FROM spend) WHERE rn = 1"""

DISTINCT_WITH_NULL_SQL = _with(TYPED_LINES_CTE) + "\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_DN.format(c=c)} AS n_distinct FROM typed"
    for c in ["code2_main", "code5_main", "offer_code", "email_account", "ip_address", "phone_delivery",
              "loyalty_number", "ward"]
)


def _profile_sql(kind: str, key: str, attrs: dict[str, str]) -> str:
    cols = ",\n       ".join(f"{_DN.format(c=src)} AS {kind}_{suffix}" for suffix, src in attrs.items())
    return _with(TYPED_LINES_CTE, _AS_OF, _WIN) + f"""
SELECT {key}, {cols},
       stddev_samp(timeutc) AS {kind}_std_timeutc
FROM win WHERE {key} IS NOT NULL GROUP BY {key}"""


_IP_ATTRS = {"n_code2_main": "code2_main", "n_code5_main": "code5_main", "n_email_account": "email_account",
             "n_offer_code": "offer_code", "n_loyalty": "loyalty_number", "n_phone": "phone_delivery",
             "n_ward": "ward"}
_PHONE_ATTRS = {"n_code2_main": "code2_main", "n_code5_main": "code5_main", "n_email_account": "email_account",
                "n_offer_code": "offer_code", "n_ip_address": "ip_address", "n_loyalty": "loyalty_number",
                "n_ward": "ward"}
_LOYALTY_ATTRS = {"n_code2_main": "code2_main", "n_code5_main": "code5_main",
                  "n_email_account": "email_account", "n_offer_code": "offer_code",
                  "n_ip_address": "ip_address", "n_phone": "phone_delivery", "n_ward": "ward"}

IP_PROFILE_SQL = _profile_sql("ip", "ip_address", _IP_ATTRS)
PHONE_PROFILE_SQL = _profile_sql("phone", "phone_delivery", _PHONE_ATTRS)
LOYALTY_PROFILE_SQL = _profile_sql("loyalty", "loyalty_number", _LOYALTY_ATTRS)

STD_TIME_SQL = _with(TYPED_LINES_CTE, _AS_OF, _WIN) + "\n" + " UNION ALL ".join(
    f"SELECT '{kind}' AS key_type, {key} AS key, count(*) AS n_lines, stddev_samp(timeutc) AS std_timeutc "
    f"FROM win WHERE {key} IS NOT NULL GROUP BY {key}"
    for kind, key in [("ip", "ip_address"), ("phone", "phone_delivery"), ("loyalty", "loyalty_number")]
)

IP_DAILY_COUNTS_SQL = _with(TYPED_LINES_CTE, _AS_OF, _WIN) + """
SELECT ip_address, date, count(*) AS n_lines FROM win WHERE ip_address IS NOT NULL GROUP BY ip_address, date"""

IP_CALENDAR_FILL_SQL = _with(TYPED_LINES_CTE, _AS_OF, _WIN, """
ips AS (SELECT DISTINCT ip_address FROM win WHERE ip_address IS NOT NULL),
days AS (SELECT CAST(p.as_of - 30 + CAST(i AS INTEGER) AS DATE) AS date FROM params p, range(0, 31) r(i)),
counts AS (SELECT ip_address, date, count(*) AS n FROM win WHERE ip_address IS NOT NULL GROUP BY ALL)
""") + """
SELECT i.ip_address, d.date, coalesce(c.n, 0) AS n_lines
FROM ips i CROSS JOIN days d LEFT JOIN counts c ON c.ip_address = i.ip_address AND c.date = d.date"""

IP_SUSPECT_30_SQL = _with(TYPED_LINES_CTE, _AS_OF, _WIN) + """
SELECT ip_address, count(*) AS n_lines,
       CAST(count(*) >= 2 AS INT) AS ip_suspect_30_2, CAST(count(*) >= 5 AS INT) AS ip_suspect_30_5,
       CAST(count(*) >= 10 AS INT) AS ip_suspect_30_10, CAST(count(*) >= 20 AS INT) AS ip_suspect_30_20
FROM win WHERE ip_address IS NOT NULL GROUP BY ip_address"""

_WEEKS = """
       CAST(sum(CASE WHEN b = 0 THEN 1 ELSE 0 END) >= 5 AS INT) AS ip_suspect_week0,
       CAST(sum(CASE WHEN b = 1 THEN 1 ELSE 0 END) >= 5 AS INT) AS ip_suspect_week1,
       CAST(sum(CASE WHEN b = 2 THEN 1 ELSE 0 END) >= 5 AS INT) AS ip_suspect_week2,
       CAST(sum(CASE WHEN b = 3 THEN 1 ELSE 0 END) >= 5 AS INT) AS ip_suspect_week3"""

IP_SUSPECT_WEEK_SQL = _with(TYPED_LINES_CTE, _AS_OF, _WIN, """
blocks AS (SELECT ip_address, CAST(floor((w.date - (p.as_of - 30)) / 7) AS INT) AS b FROM win w, params p
           WHERE ip_address IS NOT NULL),
f AS (SELECT ip_address,""" + _WEEKS + """
      FROM blocks GROUP BY ip_address)
""") + """
SELECT *, ip_suspect_week0 + ip_suspect_week1 + ip_suspect_week2 + ip_suspect_week3 AS ip_suspect_week_num,
       CAST(ip_suspect_week0 + ip_suspect_week1 + ip_suspect_week2 + ip_suspect_week3 > 0 AS INT) AS ip_suspect_week
FROM f"""

SCAN_ITEMS_B2C_SQL = _with(TYPED_LINES_CTE) + """
SELECT * FROM typed WHERE order_customer_type = 'B2C' AND order_status <> 'NEW'"""

SCAN_ITEMS_BY_DATE_SQL = _with(TYPED_LINES_CTE) + "\nSELECT * FROM typed"

SCAN_ITEMS_LAST_MONTH_SQL = _with(TYPED_LINES_CTE, _AS_OF) + """
SELECT t.* FROM typed t, params p WHERE t.date >= p.as_of + 1 - 30 AND t.date < p.as_of + 1"""


# ------------------------------------------------------------------ feature rows
# Window lines of (as_of, key) targets: brute force, every target joined to its 31 days.

def _key_window_profile(kind: str, key: str, attrs: dict[str, str], targets: str, lines: str) -> str:
    cols = ",\n         ".join(f"{_DN.format(c='l.' + src)} AS {kind}_{suffix}" for suffix, src in attrs.items())
    return f"""{kind}_prof AS (
  SELECT t.as_of, t.{key}, {cols},
         stddev_samp(l.timeutc) AS {kind}_std_timeutc
  FROM (SELECT DISTINCT as_of, {key} FROM {targets} WHERE {key} IS NOT NULL) t
  JOIN {lines} l ON l.{key} = t.{key} AND l.date BETWEEN t.as_of - 30 AND t.as_of
       AND l.valid_from <= t.as_of
  GROUP BY t.as_of, t.{key})"""


def _features_sql(lines: str, targets: str, label: str) -> str:
    """Feature rows for (order_code, as_of) ``targets`` over ``lines`` (with valid_from)."""
    return f"""
olines AS (
  SELECT t.as_of, l.* FROM {targets} t JOIN {lines} l ON l.order_code = t.order_code
   AND l.date BETWEEN t.as_of - 30 AND t.as_of AND l.valid_from <= t.as_of),
meas AS (
  SELECT as_of, order_code, coalesce(sum(p_quantity), 0.0) AS p_quantity, avg(aff_commission) AS aff_commission,
         avg(offer_final_price) AS offer_final_price, avg(offer_price) AS offer_price,
         coalesce(sum(discount_amount), 0.0) AS discount_amount, coalesce(sum(aff_est_cost), 0.0) AS aff_est_cost,
         avg(p_subtotal) AS p_subtotal, avg(p_totalprice) AS p_totalprice,
         avg(p_totalorderamount) AS p_totalorderamount,
         {_DN.format(c='offer_code')} AS n_offer_code, {_DN.format(c='code2_main')} AS n_code2_main,
         {_DN.format(c='code5_main')} AS n_code5_main
  FROM olines GROUP BY as_of, order_code),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY as_of, order_code ORDER BY ts, item_pk) AS rn
                 FROM olines) WHERE rn = 1),
spend AS (SELECT as_of, order_code, aff_partnername, coalesce(sum(aff_est_cost), 0.0) AS cost
          FROM olines WHERE aff_partnername IS NOT NULL GROUP BY ALL),
dom AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY as_of, order_code
                                                     ORDER BY cost DESC, aff_partnername COLLATE "C") AS rn
                       FROM spend) WHERE rn = 1),
part AS (
  SELECT m.*, f.paymentmodes, f.paymentstatus, f.sales_application, f.ip_address, f.phone_delivery,
         f.loyalty_number, f.fraud_check, d.aff_partnername,
         CASE WHEN f.loyalty_account = f.loyalty_number THEN 1 ELSE 0 END AS is_loyalty_match,
         CASE WHEN m.aff_est_cost > 0 THEN 1 ELSE 0 END AS is_aff_use,
         CASE WHEN lower(f.email_account) = lower(f.email_delivery) THEN 1 ELSE 0 END AS is_match_email,
         CASE WHEN contains(lower(f.email_account), 'kestrelmart') THEN 1 ELSE 0 END AS is_internal_email_account
  FROM meas m JOIN firsts f USING (as_of, order_code) LEFT JOIN dom d USING (as_of, order_code)),
{_key_window_profile('ip', 'ip_address', _IP_ATTRS, 'part', lines)},
{_key_window_profile('phone', 'phone_delivery', _PHONE_ATTRS, 'part', lines)},
{_key_window_profile('loyalty', 'loyalty_number', _LOYALTY_ATTRS, 'part', lines)},
ipf AS (
  SELECT t.as_of, t.ip_address, count(*) AS n,""" + _WEEKS.replace("b = ", "(l.date - (t.as_of - 30)) // 7 = ") + f"""
  FROM (SELECT DISTINCT as_of, ip_address FROM part WHERE ip_address IS NOT NULL) t
  JOIN {lines} l ON l.ip_address = t.ip_address AND l.date BETWEEN t.as_of - 30 AND t.as_of
       AND l.valid_from <= t.as_of
  GROUP BY t.as_of, t.ip_address)
SELECT p.as_of, p.order_code,
  coalesce({_PAY.format(c='p.paymentmodes')}, '0.0') AS paymentmodes_group,
  coalesce(p.paymentstatus, '0.0') AS paymentstatus, coalesce(p.sales_application, '0.0') AS sales_application,
  coalesce(p.aff_partnername, '0.0') AS aff_partnername,
  CASE WHEN p.p_totalorderamount IS NULL OR p.p_totalorderamount = 0 THEN 0.0
       ELSE p.aff_est_cost * 100.0 / p.p_totalorderamount END AS aff_commission_fee,
  coalesce(p.p_quantity, 0) AS p_quantity, coalesce(p.aff_commission, 0) AS aff_commission,
  coalesce(p.offer_final_price, 0) AS offer_final_price, coalesce(p.offer_price, 0) AS offer_price,
  coalesce(p.discount_amount, 0) AS discount_amount, coalesce(p.aff_est_cost, 0) AS aff_est_cost,
  coalesce(p.p_subtotal, 0) AS p_subtotal, coalesce(p.p_totalprice, 0) AS p_totalprice,
  coalesce(p.p_totalorderamount, 0) AS p_totalorderamount,
  p.n_offer_code, p.n_code2_main, p.n_code5_main,
  coalesce(CAST(f.n >= 2 AS INT), 0) AS ip_suspect_30_2, coalesce(CAST(f.n >= 5 AS INT), 0) AS ip_suspect_30_5,
  coalesce(CAST(f.n >= 10 AS INT), 0) AS ip_suspect_30_10, coalesce(CAST(f.n >= 20 AS INT), 0) AS ip_suspect_30_20,
  coalesce(f.ip_suspect_week0, 0) AS ip_suspect_week0, coalesce(f.ip_suspect_week1, 0) AS ip_suspect_week1,
  coalesce(f.ip_suspect_week2, 0) AS ip_suspect_week2, coalesce(f.ip_suspect_week3, 0) AS ip_suspect_week3,
  coalesce(f.ip_suspect_week0 + f.ip_suspect_week1 + f.ip_suspect_week2 + f.ip_suspect_week3, 0) AS ip_suspect_week_num,
  coalesce(CAST(f.ip_suspect_week0 + f.ip_suspect_week1 + f.ip_suspect_week2 + f.ip_suspect_week3 > 0 AS INT), 0)
    AS ip_suspect_week,
  {", ".join(f"coalesce(i.ip_{s}, 0) AS ip_{s}" for s in _IP_ATTRS)}, coalesce(i.ip_std_timeutc, 0) AS ip_std_timeutc,
  {", ".join(f"coalesce(ph.phone_{s}, 0) AS phone_{s}" for s in _PHONE_ATTRS)},
  coalesce(ph.phone_std_timeutc, 0) AS phone_std_timeutc,
  {", ".join(f"coalesce(lo.loyalty_{s}, 0) AS loyalty_{s}" for s in _LOYALTY_ATTRS)},
  coalesce(lo.loyalty_std_timeutc, 0) AS loyalty_std_timeutc,
  p.is_loyalty_match, p.is_aff_use, p.is_match_email, p.is_internal_email_account,
  {label} AS label
FROM part p
LEFT JOIN ipf f ON f.ip_address = p.ip_address AND f.as_of = p.as_of
LEFT JOIN ip_prof i ON i.ip_address = p.ip_address AND i.as_of = p.as_of
LEFT JOIN phone_prof ph ON ph.phone_delivery = p.phone_delivery AND ph.as_of = p.as_of
LEFT JOIN loyalty_prof lo ON lo.loyalty_number = p.loyalty_number AND lo.as_of = p.as_of"""


ORDER_FEATURES_DAILY_SQL = _with(
    TYPED_LINES_CTE,
    "vlines AS (SELECT *, date AS valid_from FROM typed)",
    "targets AS (SELECT DISTINCT order_code, date AS as_of FROM typed)",
    _features_sql("vlines", "targets", "CASE WHEN p.fraud_check = 'YES' THEN 1 ELSE 0 END"),
)

# Single window: lines dated as_of-30 .. first day of as_of's month (exclusive).
ORDER_FEATURES_MONTH_SQL = _with(
    TYPED_LINES_CTE, "params AS (SELECT max(date) + 1 AS as_of FROM typed)",
    """mlines AS (SELECT t.*, p.as_of - 30 AS valid_from FROM typed t, params p
       WHERE t.date >= p.as_of - 30 AND t.date < date_trunc('month', p.as_of))""",
    "targets AS (SELECT DISTINCT order_code, p.as_of FROM mlines, params p)",
    # Every window line counts for the one as-of day: widen the date test to the month window.
    _features_sql("mlines", "targets", "CASE WHEN p.fraud_check = 'YES' THEN 1 ELSE 0 END"),
)

# Order of copies of one incoming line: latest arrival, then order time, then the other columns.
_LATEST_COPY = "received_at DESC NULLS LAST, ts DESC NULLS LAST, order_code DESC NULLS LAST, date DESC NULLS LAST, time DESC NULLS LAST, timeutc DESC NULLS LAST, paymentmodes DESC NULLS LAST, paymentstatus DESC NULLS LAST, email_account DESC NULLS LAST, email_delivery DESC NULLS LAST, user_id DESC NULLS LAST, phone_delivery DESC NULLS LAST, ward DESC NULLS LAST, ip_address DESC NULLS LAST, loyalty_account DESC NULLS LAST, loyalty_number DESC NULLS LAST, sales_application DESC NULLS LAST, order_customer_type DESC NULLS LAST, order_status DESC NULLS LAST, offer_code DESC NULLS LAST, code2_main DESC NULLS LAST, code5_main DESC NULLS LAST, aff_partnername DESC NULLS LAST, p_quantity DESC NULLS LAST, aff_commission DESC NULLS LAST, offer_final_price DESC NULLS LAST, offer_price DESC NULLS LAST, discount_amount DESC NULLS LAST, aff_est_cost DESC NULLS LAST, p_subtotal DESC NULLS LAST, p_totalprice DESC NULLS LAST, p_totalorderamount DESC NULLS LAST, fraud_check DESC NULLS LAST"

_NEW_TYPED = TYPED_LINES_CTE.replace("FROM order_lines", "FROM new_order_lines").replace(
    "raw_ts AS", "raw_new AS").replace("FROM raw_ts", "FROM raw_new").replace(
    "typed AS", "typed_new_all AS").replace(
    "p_subtotal, p_totalprice, p_totalorderamount, fraud_check",
    "p_subtotal, p_totalprice, p_totalorderamount, CAST(NULL AS VARCHAR) AS fraud_check, received_at")

ORDER_FEATURES_FOR_ORDERS_SQL = _with(
    TYPED_LINES_CTE, _NEW_TYPED,
    """inc AS (SELECT * EXCLUDE (rn, received_at) FROM (
         SELECT *, row_number() OVER (PARTITION BY item_pk ORDER BY """ + _LATEST_COPY + """) AS rn FROM typed_new_all)
       WHERE rn = 1)""",
    """req AS (SELECT DISTINCT trim(order_code, ' ' || chr(9) || chr(13) || chr(10)) AS order_code FROM score_requests)""",
    "targets AS (SELECT order_code, min(date) AS as_of FROM inc WHERE order_code IN (SELECT order_code FROM req) GROUP BY order_code)",
    """vlines AS (SELECT *, date + 1 AS valid_from FROM typed UNION ALL SELECT *, date AS valid_from FROM inc)""",
    _features_sql("vlines", "targets", "0"),
)

_DAILY = f"daily AS ({ORDER_FEATURES_DAILY_SQL})"
_STUB = """stub AS (SELECT as_of, order_code, label, (CAST(order_code AS BIGINT) % 100) / 100.0 AS score,
                  CASE WHEN (CAST(order_code AS BIGINT) % 100) / 100.0 < 0.5 THEN 0 ELSE 1 END AS predicted
           FROM daily)"""

IP_PROFILE_DAILY_RANGE_SQL = _with(
    TYPED_LINES_CTE,
    "vlines AS (SELECT *, date AS valid_from FROM typed)",
    "part AS (SELECT DISTINCT ip_address, date AS as_of FROM typed WHERE ip_address IS NOT NULL)",
    _key_window_profile("ip", "ip_address", _IP_ATTRS, "part", "vlines"),
    """ipf AS (
  SELECT t.as_of, t.ip_address, count(*) AS n,""" + _WEEKS.replace("b = ", "(l.date - (t.as_of - 30)) // 7 = ") + """
  FROM part t JOIN vlines l ON l.ip_address = t.ip_address AND l.date BETWEEN t.as_of - 30 AND t.as_of
  GROUP BY t.as_of, t.ip_address)""",
) + f"""
SELECT p.as_of, p.ip_address, {", ".join(f"p.ip_{s}" for s in _IP_ATTRS)}, p.ip_std_timeutc,
  CAST(f.n >= 2 AS INT) AS ip_suspect_30_2, CAST(f.n >= 5 AS INT) AS ip_suspect_30_5,
  CAST(f.n >= 10 AS INT) AS ip_suspect_30_10, CAST(f.n >= 20 AS INT) AS ip_suspect_30_20,
  f.ip_suspect_week0, f.ip_suspect_week1, f.ip_suspect_week2, f.ip_suspect_week3,
  f.ip_suspect_week0 + f.ip_suspect_week1 + f.ip_suspect_week2 + f.ip_suspect_week3 AS ip_suspect_week_num,
  CAST(f.ip_suspect_week0 + f.ip_suspect_week1 + f.ip_suspect_week2 + f.ip_suspect_week3 > 0 AS INT) AS ip_suspect_week
FROM ip_prof p JOIN ipf f USING (as_of, ip_address)"""

CLASS_WEIGHTS_SQL = _with(_DAILY) + """
SELECT label, count(*) AS n, (SELECT count(*) FROM daily) / (2.0 * count(*)) AS weight FROM daily GROUP BY label"""

THRESHOLD_CLASS_SQL = _with(_DAILY, _STUB) + "\nSELECT as_of, order_code, score, predicted FROM stub"

ARGMAX_CLASS_SQL = _with(_DAILY, _STUB) + """
SELECT as_of, order_code, 1.0 - score AS p0, score AS p1, CASE WHEN score > 1.0 - score THEN 1 ELSE 0 END AS predicted
FROM stub"""

CONFUSION_MATRIX_SQL = _with(_DAILY, _STUB, """
cells AS (SELECT l.label, p.predicted FROM (VALUES (0), (1)) l(label), (VALUES (0), (1)) p(predicted)),
counts AS (SELECT label, predicted, count(*) AS n FROM stub GROUP BY ALL)
""") + """
SELECT c.label, c.predicted, coalesce(n.n, 0) AS n,
       coalesce(coalesce(n.n, 0) / nullif(sum(coalesce(n.n, 0)) OVER (PARTITION BY c.label), 0), 0.0) AS row_share
FROM cells c LEFT JOIN counts n USING (label, predicted)"""

CLASS_METRICS_SQL = _with(_DAILY, _STUB, """
m AS (SELECT k AS class,
        sum(CASE WHEN predicted = k AND label = k THEN 1 ELSE 0 END) AS tp,
        sum(CASE WHEN predicted = k AND label <> k THEN 1 ELSE 0 END) AS fp,
        sum(CASE WHEN predicted <> k AND label = k THEN 1 ELSE 0 END) AS fn,
        avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy
      FROM stub, (VALUES (0), (1)) v(k) GROUP BY k),
pr AS (SELECT class, coalesce(tp / nullif(tp + fp, 0), 0.0) AS p, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r,
              tp + fn AS support, accuracy FROM m)
""") + """
SELECT class, p AS precision, r AS recall, coalesce(2 * p * r / nullif(p + r, 0), 0.0) AS f1, support, accuracy FROM pr"""

_CURVE = _with(_DAILY, _STUB, """
t AS (SELECT DISTINCT score AS threshold FROM stub),
c AS (SELECT t.threshold,
        sum(CASE WHEN s.score >= t.threshold AND s.label = 1 THEN 1 ELSE 0 END) AS tp,
        sum(CASE WHEN s.score >= t.threshold AND s.label <> 1 THEN 1 ELSE 0 END) AS fp,
        sum(CASE WHEN s.score < t.threshold AND s.label = 1 THEN 1 ELSE 0 END) AS fn,
        sum(CASE WHEN s.score < t.threshold AND s.label <> 1 THEN 1 ELSE 0 END) AS tn
      FROM t, stub s GROUP BY t.threshold)
""")

PR_CURVE_POINTS_SQL = _CURVE + """
SELECT threshold, tp, fp, fn, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall FROM c"""

ROC_POINTS_SQL = _CURVE + """
SELECT threshold, fp / nullif(fp + tn, 0) AS fpr, tp / nullif(tp + fn, 0) AS tpr FROM c"""

SCORE_HISTOGRAM_SQL = _with(_DAILY, _STUB, """
b AS (SELECT min(score) AS lo, max(score) AS hi FROM stub),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(0, 20) r(i)),
binned AS (SELECT CASE WHEN b.hi = b.lo THEN 0
                       ELSE least(CAST(floor((s.score - b.lo) / ((b.hi - b.lo) / 20.0)) AS INTEGER), 19) END AS bin
           FROM stub s, b)
""") + """
SELECT bins.bin, b.lo + bins.bin * ((b.hi - b.lo) / 20.0) AS lower,
       (SELECT count(*) FROM binned x WHERE x.bin = bins.bin) AS n
FROM bins, b"""

ONE_HOT_LEVELS_SQL = _with(_DAILY, """
lv AS (SELECT DISTINCT 'paymentmodes_group' AS column_name, paymentmodes_group AS level, 0 AS ci FROM daily
       UNION ALL SELECT DISTINCT 'paymentstatus', paymentstatus, 1 FROM daily
       UNION ALL SELECT DISTINCT 'sales_application', sales_application, 2 FROM daily
       UNION ALL SELECT DISTINCT 'aff_partnername', aff_partnername, 3 FROM daily)
""") + """
SELECT column_name, level, column_name || '_' || level AS feature_name,
       CAST(row_number() OVER (ORDER BY ci, level COLLATE "C") AS INTEGER) AS position FROM lv"""

READ_DICTIONARIES_SQL = """
SELECT 'feature' AS kind, feature AS name, label FROM feature_glossary
UNION ALL SELECT 'variable', variable, label FROM variable_glossary"""

READ_FEATURE_META_SQL = _with(TYPED_LINES_CTE) + """
SELECT DISTINCT month, variable_group, trim(variable_names) AS variable_names, trim(features_name) AS features_name,
       meaning, "values", values_types
FROM feature_meta WHERE month = (SELECT strftime(max(date), '%Y%m') FROM typed)"""

TRAINING_STATUS_SQL = _with(TYPED_LINES_CTE, """
req AS (SELECT * FROM (VALUES ('lgb'), ('rf'), ('mlp'), ('svm'), ('dec')) v(model_type)),
have AS (SELECT DISTINCT model_type FROM model_runs WHERE version = 'v0.0.3' AND artifact = 'model'
         AND month = (SELECT strftime(max(date), '%Y%m') FROM typed)),
per AS (SELECT r.model_type, h.model_type IS NOT NULL AS present FROM req r LEFT JOIN have h USING (model_type))
""") + """
SELECT model_type, present FROM per UNION ALL SELECT 'all', bool_and(present) FROM per"""

_NEW_ONLY = _NEW_TYPED.replace("FROM new_order_lines", "FROM new_order_lines")
_REQ = "req AS (SELECT DISTINCT trim(order_code, ' ' || chr(9) || chr(13) || chr(10)) AS order_code FROM score_requests)"

LATE_LINES_REPORT_SQL = _with(_NEW_ONLY, """
f AS (SELECT item_pk, ts, date, received_at FROM (
        SELECT *, row_number() OVER (PARTITION BY item_pk ORDER BY received_at, ts, date) AS rn FROM typed_new_all)
      WHERE rn = 1)
""") + """
SELECT date, count(*) AS n_lines,
       sum(CASE WHEN date_diff('second', ts, received_at) > 3600 THEN 1 ELSE 0 END) AS n_late,
       max(date_diff('second', ts, received_at)) AS max_delay_s
FROM f GROUP BY date"""

STREAM_IP_DAILY_COUNTS_SQL = _with(_NEW_ONLY) + """
SELECT ip_address, date, count(DISTINCT item_pk) AS n_lines FROM typed_new_all
WHERE ip_address IS NOT NULL GROUP BY ip_address, date"""

LOOKUP_ORDER_KEYS_SQL = _with(_NEW_ONLY, _REQ) + """
SELECT order_code, phone_delivery, ip_address, loyalty_number FROM (
  SELECT *, row_number() OVER (PARTITION BY order_code ORDER BY ts, item_pk, received_at) AS rn
  FROM typed_new_all WHERE order_code IN (SELECT order_code FROM req)) WHERE rn = 1"""

SCAN_ORDER_ITEMS_SQL = _with(_NEW_ONLY, _REQ) + """
SELECT * EXCLUDE (fraud_check) FROM typed_new_all WHERE order_code IN (SELECT order_code FROM req)"""

_HIST30 = "hist AS (SELECT t.* FROM typed t WHERE t.date >= (SELECT max(date) + 1 FROM typed) - 30 AND t.date < (SELECT max(date) + 1 FROM typed))"

UNION_HISTORY_NEW_SQL = _with(TYPED_LINES_CTE, _NEW_ONLY, _REQ, _HIST30) + """
SELECT *, 'history' AS source FROM hist
UNION ALL
SELECT * EXCLUDE (received_at), 'new' AS source FROM typed_new_all WHERE order_code IN (SELECT order_code FROM req)"""

SCAN_RELATED_ITEMS_SQL = _with(TYPED_LINES_CTE, _NEW_ONLY, _REQ, _HIST30, """
inc AS (SELECT * FROM typed_new_all WHERE order_code IN (SELECT order_code FROM req))
""") + """
SELECT * FROM hist h
WHERE h.phone_delivery IN (SELECT phone_delivery FROM inc WHERE phone_delivery IS NOT NULL)
   OR h.ip_address IN (SELECT ip_address FROM inc WHERE ip_address IS NOT NULL)
   OR h.loyalty_number IN (SELECT loyalty_number FROM inc WHERE loyalty_number IS NOT NULL)"""

SCAN_RELATED_ITEMS_ALL_SQL = _with(TYPED_LINES_CTE, _NEW_ONLY, _REQ, _HIST30, """
k AS (SELECT order_code AS req_order_code, phone_delivery AS ph, ip_address AS ip, loyalty_number AS card FROM (
  SELECT *, row_number() OVER (PARTITION BY order_code ORDER BY ts, item_pk, received_at) AS rn
  FROM typed_new_all WHERE order_code IN (SELECT order_code FROM req)) WHERE rn = 1 AND phone_delivery IS NOT NULL)
""") + """
SELECT k.req_order_code, h.* FROM hist h JOIN k ON h.phone_delivery = k.ph
  AND (k.ip IS NULL OR h.ip_address = k.ip) AND (k.card IS NULL OR h.loyalty_number = k.card)"""

MERGE_NEW_ORDER_LINES_SQL = _with(TYPED_LINES_CTE, _NEW_ONLY, """
inc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_pk ORDER BY """ + _LATEST_COPY + """) AS rn
                       FROM typed_new_all) WHERE rn = 1 AND item_pk NOT IN (SELECT item_pk FROM typed))
""") + """
SELECT *, CAST(NULL AS TIMESTAMP) AS received_at FROM typed
UNION ALL SELECT * EXCLUDE (rn) FROM inc"""

INGEST_ORDER_LINES_SQL = TYPED_ORDER_LINES_SQL
