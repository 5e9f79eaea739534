"""Column lists, declared input schemas and fixed rule tables of the order-risk jobs."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

# Raw order-line columns as the order database exports them. Money columns and the
# affiliate commission arrive as doubles; everything else is text.
_RAW_TEXT = [
    "order_date", "order_code", "paymentmodes", "paymentstatus", "email_account", "user_id",
    "phone_delivery", "email_delivery", "street", "ward", "district", "province", "offer_code",
    "offer_name", "merchantcode", "warehouse", "p_quantity",
]
_RAW_TAIL = [
    ("aff_commission", DoubleType()), ("aff_partnername", StringType()),
    ("aff_utmsource", StringType()), ("code2_main", StringType()), ("code3_main", StringType()),
    ("code5_main", StringType()), ("item_pk", StringType()),
    ("offer_final_price", DoubleType()), ("offer_price", DoubleType()),
    ("p_subtotal", DoubleType()), ("p_totalprice", DoubleType()),
    ("discount_amount", DoubleType()), ("p_totalorderamount", DoubleType()),
    ("loyalty_account", StringType()), ("loyalty_number", StringType()),
    ("order_customer_type", StringType()), ("order_status", StringType()),
    ("sales_application", StringType()), ("ip_address", StringType()),
    ("sales_unit", StringType()),
]

ORDER_LINES_SCHEMA = StructType(
    [StructField(c, StringType()) for c in _RAW_TEXT]
    + [StructField(c, t) for c, t in _RAW_TAIL]
    + [StructField("fraud_check", StringType())]
)
NEW_ORDER_LINES_SCHEMA = StructType(
    [StructField(c, StringType()) for c in _RAW_TEXT]
    + [StructField(c, t) for c, t in _RAW_TAIL]
    + [StructField("received_at", TimestampNTZType())]
)

# Typed order lines: the input of every feature operator.
TYPED_COLUMNS = [
    "order_code", "item_pk", "ts", "date", "time", "timeutc", "paymentmodes", "paymentstatus",
    "email_account", "email_delivery", "user_id", "phone_delivery", "ward", "ip_address",
    "loyalty_account", "loyalty_number", "sales_application", "order_customer_type",
    "order_status", "offer_code", "code2_main", "code5_main", "aff_partnername", "p_quantity",
    "aff_commission", "offer_final_price", "offer_price", "discount_amount", "aff_est_cost",
    "p_subtotal", "p_totalprice", "p_totalorderamount", "fraud_check",
]

# Order-level attributes repeated on every line of an order.
ORDER_ATTRIBUTES = [
    "order_code", "ts", "paymentmodes", "paymentstatus", "email_account", "user_id",
    "phone_delivery", "email_delivery", "ward", "loyalty_account", "loyalty_number",
    "sales_application", "ip_address", "fraud_check", "date", "time",
]

# Per-order measures: (output column, aggregate kind, source column).
ORDER_SUMS = ["p_quantity", "discount_amount", "aff_est_cost"]
ORDER_AVERAGES = [
    "aff_commission", "offer_final_price", "offer_price", "p_subtotal", "p_totalprice",
    "p_totalorderamount",
]
ORDER_MEASURE_COLUMNS = [
    "p_quantity", "aff_commission", "offer_final_price", "offer_price", "discount_amount",
    "aff_est_cost", "p_subtotal", "p_totalprice", "p_totalorderamount",
]
ORDER_DISTINCT = {"n_offer_code": "offer_code", "n_code2_main": "code2_main", "n_code5_main": "code5_main"}

# Behaviour profiles: key column, output prefix and the attributes counted distinctly
# (output suffix -> source column), in output order.
PROFILES = {
    "ip": ("ip_address", {
        "n_code2_main": "code2_main", "n_code5_main": "code5_main",
        "n_email_account": "email_account", "n_offer_code": "offer_code",
        "n_loyalty": "loyalty_number", "n_phone": "phone_delivery", "n_ward": "ward",
    }),
    "phone": ("phone_delivery", {
        "n_code2_main": "code2_main", "n_code5_main": "code5_main",
        "n_email_account": "email_account", "n_offer_code": "offer_code",
        "n_ip_address": "ip_address", "n_loyalty": "loyalty_number", "n_ward": "ward",
    }),
    "loyalty": ("loyalty_number", {
        "n_code2_main": "code2_main", "n_code5_main": "code5_main",
        "n_email_account": "email_account", "n_offer_code": "offer_code",
        "n_ip_address": "ip_address", "n_phone": "phone_delivery", "n_ward": "ward",
    }),
}

# Trailing window of every profile: the as-of day and the 30 days before it.
WINDOW_DAYS = 31
# Line-count thresholds of the 30-day IP flags and the weekly flag.
IP_SUSPECT_THRESHOLDS = [2, 5, 10, 20]
IP_WEEK_THRESHOLD = 5
IP_WEEK_BLOCKS = 4

IP_FLAG_COLUMNS = (
    [f"ip_suspect_30_{k}" for k in IP_SUSPECT_THRESHOLDS]
    + [f"ip_suspect_week{i}" for i in range(IP_WEEK_BLOCKS)]
    + ["ip_suspect_week_num", "ip_suspect_week"]
)

# Payment-mode grouping rules, applied in this order; the first that holds wins.
# (text, test, group): test 'prefix' = starts with text, 'contains' = text anywhere.
PAYMENT_RULES = [
    ("DISCOUNT", "prefix", "DISCOUNT"),
    ("Tra gop", "prefix", "TRA_GOP"),
    ("INVOICE", "prefix", "INVOICE"),
    ("NAPAS", "contains", "NAPAS"),
    ("EWallet", "prefix", "EWALLET"),
    ("ONEPAY", "contains", "ONEPAY"),
]

# Default internal e-mail domain token flagged on buyer accounts.
INTERNAL_EMAIL_TOKEN = "kestrelmart"

# Categorical feature columns, in one-hot order; a null category is encoded as this text.
CATEGORY_COLUMNS = ["paymentmodes_group", "paymentstatus", "sales_application", "aff_partnername"]
NULL_CATEGORY = "0.0"

# Feature row layout shared by the training, monthly and scoring feature jobs.
PROFILE_FEATURES = [
    f"{p}_{s}" for p, (_, attrs) in PROFILES.items() for s in list(attrs) + ["std_timeutc"]
]
FLAG_FEATURES = ["is_loyalty_match", "is_aff_use", "is_match_email", "is_internal_email_account"]
FEATURE_COLUMNS = (
    ["as_of", "order_code"] + CATEGORY_COLUMNS + ["aff_commission_fee"] + ORDER_MEASURE_COLUMNS
    + list(ORDER_DISTINCT) + IP_FLAG_COLUMNS + PROFILE_FEATURES + FLAG_FEATURES + ["label"]
)
NUMERIC_FEATURES = [c for c in FEATURE_COLUMNS if c not in ("as_of", "order_code", "label") and c not in CATEGORY_COLUMNS]

# Reason texts: groups shown to reviewers, and renamed groups.
REASON_GROUPS = ["ORDER", "IP", "PHONE", "LOYALTY", "COST", "BROWSER"]
REASON_GROUP_NAMES = {"PHONE": "DeliveryPhone", "COST": "Affiliate"}

MODEL_TYPES = ["lgb", "rf", "mlp", "svm", "dec"]
