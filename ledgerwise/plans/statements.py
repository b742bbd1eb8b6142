"""The limits pipeline stated as plain SQL (DuckDB dialect) over the raw input tables.

These statements say what each job returns, written independently of the DataFrame
code; the test suite runs both and compares. Input tables are expected as views
named after the tables.
"""

from __future__ import annotations


def _digits(cell: str) -> str:
    d = f"regexp_replace(coalesce({cell}, ''), '[^0-9]', '', 'g')"
    return f"(CASE WHEN {d} = '' THEN 0 ELSE TRY_CAST({d} AS BIGINT) END)"


def _overflow(cell: str) -> str:
    d = f"regexp_replace(coalesce({cell}, ''), '[^0-9]', '', 'g')"
    return f"({d} <> '' AND TRY_CAST({d} AS BIGINT) IS NULL)"


def _decimal(cell: str) -> str:
    t = f"trim(replace(coalesce({cell}, ''), ',', ''))"
    return f"(CASE WHEN {t} = '' THEN NULL ELSE TRY_CAST({t} AS DECIMAL(18,2)) END)"


def _date(cell: str, formats: tuple[str, ...]) -> str:
    tries = ", ".join(f"try_strptime({cell}, '{f}')" for f in formats)
    return f"CAST(coalesce({tries}) AS DATE)"


CHEQUE_FORMATS = ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y", "%d-%b-%Y")
CREDIT_FORMATS = ("%Y-%m-%d", "%m/%d/%Y")

# Ordered bounce categories as SQL: first match wins, blank is NA, else the text itself.
_CATEGORY = """CASE WHEN br = '' THEN 'NA'
  WHEN regexp_matches(br, '[Ii]nsufficient') THEN 'Insufficient Funds'
  WHEN regexp_matches(br, 'onnectivity') THEN 'Connectivity'
  WHEN regexp_matches(br, '[Oo]thers') THEN 'Other Reasons'
  WHEN regexp_matches(br, '[Ss]ignature') THEN 'Signature Mismatch'
  WHEN regexp_matches(br, '(?i)exceed') THEN 'Exceeds Arrangement'
  WHEN regexp_matches(br, 'mount|[Ww]ords|[Dd]iffer') THEN 'Words_Figures Differ'
  WHEN regexp_matches(br, '[Dd]ate') THEN 'Wrong Date'
  WHEN regexp_matches(br, '[Bb]lock') THEN 'Customer Blocked'
  WHEN regexp_matches(br, '[Dd]raw') THEN 'Drawer Issue'
  ELSE br END"""

_FAULT = (
    "CASE WHEN bouncereason IN ('Insufficient Funds', 'Signature Mismatch', "
    "'Exceeds Arrangement', 'Drawer Issue', 'Customer Blocked') THEN 1 ELSE 0 END"
)


def pipeline_ctes(rule: str = "v0", known_on: str | None = None) -> str:
    """CTEs from raw tables to ``limits``; ``known_on`` replays the trackers as of a date."""
    exc_filter = f"WHERE CAST(added_at AS DATE) < DATE '{known_on}'" if known_on else ""
    chq_filter = (
        f"WHERE {_date('cheque_date', CHEQUE_FORMATS)} < DATE '{known_on}'" if known_on else ""
    )
    crd_filter = (
        f"AND {_date('cheque_collected_date', CREDIT_FORMATS)} < DATE '{known_on}'"
        if known_on else ""
    )
    if rule == "v0":
        take_cheque = """CASE WHEN exceptions = 'WL' THEN 'yes' WHEN exceptions = 'BL' THEN 'no'
      WHEN deliver = 'no' THEN 'no' WHEN everBouncedCount + creditEverBouncedCount > 5 THEN 'no'
      WHEN everBouncedCount >= 3 THEN 'no' ELSE 'yes' END"""
    else:
        take_cheque = """CASE WHEN exceptions = 'WL' AND creditActive <> 'yes' THEN 'yes'
      WHEN exceptions = 'BL' THEN 'no' WHEN deliver = 'no' THEN 'no'
      WHEN everBouncedCount + creditEverBouncedCount > 5 THEN 'no'
      WHEN creditActive = 'yes' THEN 'no' WHEN reattempt_pct > 0.25 THEN 'no' ELSE 'yes' END"""
    return f"""
chq_raw AS (
  SELECT coalesce(cheque_date, '') AS dt, businessid AS bid,
         trim(replace(coalesce(amount, ''), ',', '')) AS amt, final_status AS finalstatus,
         coalesce(bounce_reason, '') AS br, {_digits('replacement_days')} AS repldays
  FROM cheque_ledger {chq_filter}),
chq_typed AS (
  SELECT *, {_date('dt', CHEQUE_FORMATS)} AS date, TRY_CAST(amt AS DECIMAL(18,2)) AS amount
  FROM chq_raw WHERE amt <> ''),
chq_clean AS (
  SELECT date, bid, amount, finalstatus, br AS bouncereason, repldays FROM chq_typed
  WHERE amount IS NOT NULL AND (dt = '' OR date IS NOT NULL)),
chq_class AS (
  SELECT date, bid, amount, finalstatus, {_CATEGORY.replace("br", "bouncereason")} AS bouncereason,
         repldays FROM chq_clean),
chq AS (SELECT *, {_FAULT} AS custBounce FROM chq_class),
cheque_agg AS (
  SELECT bid, count(date) AS totalChequesEver, CAST(sum(amount) AS DECIMAL(18,2)) AS totalChequesValue,
    avg(repldays) AS avgRepayTime,
    count(*) FILTER (WHERE finalstatus = 'Collected') AS currOutsCount,
    CAST(sum(amount) FILTER (WHERE finalstatus = 'Collected') AS DECIMAL(18,2)) AS currOutsValue,
    count(*) FILTER (WHERE finalstatus = 'Bounced' AND custBounce = 1) AS currBouncedCount,
    CAST(sum(amount) FILTER (WHERE finalstatus = 'Bounced' AND custBounce = 1) AS DECIMAL(18,2)) AS currBouncedValue,
    count(*) FILTER (WHERE custBounce = 1) AS everBouncedCount,
    CAST(sum(amount) FILTER (WHERE custBounce = 1) AS DECIMAL(18,2)) AS everBouncedValue,
    CAST(max(amount) FILTER (WHERE custBounce = 0 AND date < DATE '2017-04-01') AS DECIMAL(18,2)) AS grandpaMax
  FROM chq GROUP BY bid),
crd_clean AS (
  SELECT cust_id AS bid, {_digits('cumulative_amount')} AS amount, confirmed_cleared AS status,
    ever_bounced, {_digits('days_to_repay')} AS repayDays, {_digits('collection_attempts')} AS repayAttempts,
    {_date('cheque_collected_date', CREDIT_FORMATS)} AS collected_date,
    {_decimal('net_collection_amount')} AS net_collection_amount
  FROM credit_ledger
  WHERE coalesce(cust_id, '') <> '' AND NOT {_overflow('cumulative_amount')}
    AND NOT {_overflow('days_to_repay')} AND NOT {_overflow('collection_attempts')} {crd_filter}),
credit_agg AS (
  SELECT bid,
    nullif(count(*) FILTER (WHERE status = 'Bounced'), 0) AS currCreditBouncedCount,
    sum(amount) FILTER (WHERE status = 'Bounced') AS currCreditBouncedValue,
    nullif(count(*) FILTER (WHERE status IS DISTINCT FROM 'Cleared'), 0) AS currCreditOutsCount,
    sum(amount) FILTER (WHERE status IS DISTINCT FROM 'Cleared') AS currCreditOutsValue,
    nullif(count(*) FILTER (WHERE ever_bounced = 'Yes'), 0) AS creditEverBouncedCount,
    sum(amount) FILTER (WHERE ever_bounced = 'Yes') AS creditEverBouncedValue,
    count(*) AS creditEverUseCount, sum(amount) AS creditEverUseValue,
    avg(repayDays) AS creditAvgRepayDays, avg(repayAttempts) AS creditAvgRepayAttempts
  FROM crd_clean GROUP BY bid),
active AS (SELECT DISTINCT businessid AS bid, 'yes' AS creditActive FROM credit_accounts WHERE Status = 'ACTIVE'),
term_rows AS (
  SELECT DISTINCT businessid AS bid, {_decimal('transactional_limit')} AS creditTransactionLimit,
    {_decimal('overall_limit')} AS creditOverallLimit,
    CASE WHEN coalesce(product, '') = '' THEN NULL ELSE product END AS creditProduct
  FROM credit_accounts WHERE Status = 'ACTIVE'),
terms AS (
  SELECT * FROM term_rows WHERE bid IN (SELECT bid FROM term_rows GROUP BY bid HAVING count(*) = 1)),
exc AS (
  SELECT businessid, bool_or(list_name = 'BL') AS is_bl, bool_or(list_name = 'WL') AS is_wl
  FROM cheque_exceptions {exc_filter} GROUP BY businessid),
directory AS (
  SELECT DISTINCT b.businessid AS bid, b.displayname AS storename,
    CASE WHEN x.is_bl THEN 'BL' WHEN x.is_wl THEN 'WL' ELSE 'NONE' END AS exceptions,
    CAST(b.onboarddatenew AS DATE) AS onboard_date, b.businesstype, b.businesssubtype, a.addresslocality
  FROM businesses b
  LEFT JOIN addresses a ON a.addressentityid = b.businessid AND a.addresstype = 'SHIPPING'
  LEFT JOIN exc x ON x.businessid = b.businessid),
facts AS (
  SELECT o.order_item_id, c.businessid, CAST(o.src_created_time AS DATE) AS order_date,
    o.quantity - o.cancelled_units - o.returned_units - o.return_requested_quantity AS net_units,
    CASE WHEN o.quantity = 0 THEN NULL ELSE
      CAST((o.quantity - o.cancelled_units - o.returned_units - o.return_requested_quantity)
           * o.order_item_amount AS DOUBLE) / o.quantity END AS net_value,
    l.distributed, a.orderitem_id, a.reattempt_quantity, a.return_quantity, r.isfillrate
  FROM order_items o
  JOIN buyers c ON c.customerid = o.buyer_id
  JOIN (SELECT DISTINCT businessid FROM businesses) kb ON kb.businessid = c.businessid
  JOIN listings l ON l.listing_id = o.listing_id
    AND l.sp_id IS NOT NULL AND l.pin IS NOT NULL AND l.pvid IS NOT NULL
  LEFT JOIN delivery_attempts a ON a.orderitem_id = o.order_item_id
  LEFT JOIN reason_codes r ON r.reason_code = a.reason_code),
metrics AS (
  SELECT businessid,
    count(DISTINCT CASE WHEN net_units > 0 THEN order_date END) AS order_dates,
    sum(net_value) AS order_value,
    count(*) FILTER (WHERE reattempt_quantity > 0) AS reattempt_orderitems,
    count(*) FILTER (WHERE return_quantity > 0 AND isfillrate = false) AS return_orderitems,
    count(DISTINCT orderitem_id) AS attempted_orderitems,
    sum(net_value) FILTER (WHERE distributed) AS fmcg_sales
  FROM facts GROUP BY businessid),
profile AS (
  SELECT d.*, m.order_dates, m.order_value,
    CASE WHEN m.attempted_orderitems = 0 THEN 0.0
         ELSE CAST(m.reattempt_orderitems AS DOUBLE) / m.attempted_orderitems END AS reattempt_pct,
    CASE WHEN m.attempted_orderitems = 0 THEN 0.0
         ELSE CAST(m.return_orderitems AS DOUBLE) / m.attempted_orderitems END AS return_pct,
    CASE WHEN m.order_value = 0 THEN 0.0 ELSE m.fmcg_sales / m.order_value END AS fmcg_share
  FROM directory d LEFT JOIN metrics m ON m.businessid = d.bid),
profile_x AS (
  SELECT * FROM profile
  WHERE NOT coalesce(storename IN ('Test', 'Testing'), false) AND bid <> 'ST-1000000007'),
spine AS (SELECT DISTINCT bid FROM profile_x),
cheque_features AS (
  SELECT s.bid, coalesce(totalChequesEver, 0) AS totalChequesEver,
    coalesce(totalChequesValue, 0) AS totalChequesValue, coalesce(avgRepayTime, 0) AS avgRepayTime,
    coalesce(currOutsCount, 0) AS currOutsCount, coalesce(currOutsValue, 0) AS currOutsValue,
    coalesce(currBouncedCount, 0) AS currBouncedCount, coalesce(currBouncedValue, 0) AS currBouncedValue,
    coalesce(everBouncedCount, 0) AS everBouncedCount, coalesce(everBouncedValue, 0) AS everBouncedValue,
    coalesce(grandpaMax, 0) AS grandpaMax
  FROM spine s LEFT JOIN cheque_agg c ON c.bid = s.bid),
credit_features AS (
  SELECT s.bid, t.creditTransactionLimit, t.creditOverallLimit, t.creditProduct,
    g.currCreditBouncedCount, g.currCreditBouncedValue, g.currCreditOutsCount, g.currCreditOutsValue,
    g.creditEverBouncedCount, g.creditEverBouncedValue, g.creditEverUseCount, g.creditEverUseValue,
    g.creditAvgRepayDays, g.creditAvgRepayAttempts
  FROM spine s LEFT JOIN terms t ON t.bid = s.bid LEFT JOIN credit_agg g ON g.bid = s.bid),
exposure AS (
  SELECT p.bid, p.storename, p.exceptions, coalesce(p.order_dates, 0) AS order_dates,
    coalesce(p.order_value, 0) AS order_value, coalesce(p.reattempt_pct, 0) AS reattempt_pct,
    coalesce(f.creditTransactionLimit, 0) AS creditTransactionLimit,
    coalesce(f.creditOverallLimit, 0) AS creditOverallLimit, f.creditProduct,
    coalesce(f.currCreditBouncedCount, 0) AS currCreditBouncedCount,
    coalesce(f.currCreditBouncedValue, 0) AS currCreditBouncedValue,
    coalesce(f.currCreditOutsCount, 0) AS currCreditOutsCount,
    coalesce(f.currCreditOutsValue, 0) AS currCreditOutsValue,
    coalesce(f.creditEverBouncedCount, 0) AS creditEverBouncedCount,
    coalesce(f.creditEverBouncedValue, 0) AS creditEverBouncedValue,
    coalesce(f.creditEverUseCount, 0) AS creditEverUseCount,
    coalesce(f.creditEverUseValue, 0) AS creditEverUseValue,
    coalesce(f.creditAvgRepayDays, 0) AS creditAvgRepayDays,
    coalesce(f.creditAvgRepayAttempts, 0) AS creditAvgRepayAttempts,
    c.totalChequesEver, c.totalChequesValue, c.avgRepayTime, c.currOutsCount, c.currOutsValue,
    c.currBouncedCount, c.currBouncedValue, c.everBouncedCount, c.everBouncedValue, c.grandpaMax,
    CASE WHEN a.bid IS NOT NULL THEN 'yes' ELSE 'no' END AS creditActive
  FROM (SELECT DISTINCT bid, storename, exceptions, order_dates, order_value, reattempt_pct FROM profile_x) p
  LEFT JOIN credit_features f ON f.bid = p.bid
  LEFT JOIN cheque_features c ON c.bid = p.bid
  LEFT JOIN active a ON a.bid = p.bid),
cash AS (
  SELECT * REPLACE (CASE WHEN creditProduct = 'Lender-CASH' THEN CAST(15000 AS DECIMAL(18,2))
                         ELSE creditTransactionLimit END AS creditTransactionLimit)
  FROM exposure),
hold AS (
  SELECT *, currBouncedCount + currCreditBouncedCount AS totalBouncedOutstanding,
    CASE WHEN currBouncedCount + currCreditBouncedCount > 0 THEN 'no' ELSE 'yes' END AS deliver
  FROM cash),
cheque_rule AS (SELECT *, {take_cheque} AS takeCheque FROM hold),
cheque_cap AS (
  SELECT *, CAST(CASE WHEN takeCheque = 'no' THEN 0
    WHEN grandpaMax > 30000 THEN ceil(grandpaMax / 1000) * 1000
    WHEN order_dates > 4 THEN 30000 ELSE 10000 END AS DECIMAL(18,2)) AS maxChequeAmountToday
  FROM cheque_rule),
credit_rule AS (
  SELECT *, CASE WHEN creditActive <> 'yes' THEN 'no' WHEN exceptions = 'WL' THEN 'yes'
    WHEN deliver = 'no' THEN 'no' WHEN exceptions = 'BL' THEN 'no'
    WHEN everBouncedCount + creditEverBouncedCount > 5 THEN 'no' ELSE 'yes' END AS takeCredit
  FROM cheque_cap),
limits AS (
  SELECT *, CAST(CASE WHEN takeCredit = 'no' THEN 0
    ELSE least(creditOverallLimit - currCreditOutsValue, creditTransactionLimit) END AS DECIMAL(18,2))
    AS credit_limit_today
  FROM credit_rule)"""


def _with(body: str, ctes: str | None = None) -> str:
    return f"WITH {ctes or pipeline_ctes()}\n{body}"


DELIVERY_CTES = """,
deliveries AS (
  SELECT c.businessid AS bid, n.displayname AS storename, c.phonenumber,
    sum(CASE WHEN o.quantity = 0 THEN NULL
        ELSE CAST((o.quantity - o.cancelled_units) * o.order_item_amount AS DOUBLE) / o.quantity END)
      AS order_value
  FROM order_items o
  JOIN buyers c ON c.customerid = o.buyer_id AND c.istestcustomer = false
  LEFT JOIN (SELECT DISTINCT businessid, displayname FROM businesses) n ON n.businessid = c.businessid
  WHERE CAST(o.updated_promise_time AS DATE) = DATE '2017-11-27' AND o.buyer_id <> 'CU-2000000011'
  GROUP BY 1, 2, 3),
exposed AS (
  SELECT d.bid, d.storename, d.phonenumber, d.order_value, l.deliver, l.takeCheque,
    l.maxChequeAmountToday, l.takeCredit, l.credit_limit_today, l.currBouncedCount,
    l.currBouncedValue, l.currCreditBouncedCount, l.currCreditBouncedValue, l.creditActive,
    l.creditProduct, l.creditEverUseCount, l.totalChequesEver, l.exceptions, l.order_dates,
    coalesce(l.totalChequesEver >= 5 OR (l.totalChequesEver > 1 AND l.order_dates <= 5), false) AS usesCheques,
    coalesce(l.creditActive = 'yes' AND l.creditEverUseCount >= 3, false) AS usesCredit,
    coalesce(d.order_value >= l.maxChequeAmountToday, false) AS chequeExceeded,
    coalesce(d.order_value >= l.credit_limit_today, false) AS creditExceeded,
    coalesce(d.order_value >= 2 * l.credit_limit_today, false) AS bothExceeded
  FROM deliveries d LEFT JOIN limits l ON l.bid = d.bid),
calls AS (
  SELECT * EXCLUDE (usesCheques, usesCredit, chequeExceeded, creditExceeded, bothExceeded, reason),
    'yes' AS callRequired, reason AS callReason, '' AS cdName, '' AS calledTimestamp, '' AS custResponse
  FROM (SELECT *, CASE WHEN deliver = 'no' THEN 'Bounced Cheques Outstanding'
      WHEN usesCheques AND usesCredit AND bothExceeded THEN 'Credit and Cheque Limits Insufficient'
      WHEN usesCheques AND chequeExceeded THEN 'Cheque Limit Insufficient'
      WHEN usesCredit AND creditExceeded THEN 'Credit Limit Insufficient'
      ELSE 'Call Not Required' END AS reason FROM exposed)
  WHERE reason <> 'Call Not Required')"""

CLEAN_CHEQUE_LEDGER = _with("SELECT * FROM chq_clean")
CLASSIFIED_CHEQUE_LEDGER = _with("SELECT * FROM chq_class")
FAULT_FLAGGED_CHEQUE_LEDGER = _with("SELECT * FROM chq")
CHEQUE_TOTALS = _with(
    "SELECT bid, totalChequesEver, totalChequesValue, avgRepayTime FROM cheque_agg"
)
CHEQUE_OUTSTANDING = _with(
    "SELECT bid, currOutsCount, currOutsValue FROM cheque_agg WHERE currOutsCount > 0"
)
CHEQUE_BOUNCED_OPEN = _with(
    "SELECT bid, currBouncedCount, currBouncedValue FROM cheque_agg WHERE currBouncedCount > 0"
)
CHEQUE_BOUNCED_EVER = _with(
    "SELECT bid, everBouncedCount, everBouncedValue FROM cheque_agg WHERE everBouncedCount > 0"
)
CHEQUE_LEGACY_MAX = _with("SELECT bid, grandpaMax FROM cheque_agg WHERE grandpaMax IS NOT NULL")
CHEQUE_FEATURES = _with("SELECT * FROM cheque_features")
FIRST_CHEQUE_BOUNCED = _with("""SELECT c.bid,
  CAST(coalesce(max(CASE WHEN c.date = f.first_date THEN c.custBounce END), 0) AS INTEGER) AS bouncedFirstCheque
FROM chq c LEFT JOIN (SELECT bid, min(date) AS first_date FROM chq GROUP BY bid) f ON f.bid = c.bid
GROUP BY c.bid""")
BOUNCE_REASON_BREAKDOWN = _with("""SELECT bouncereason, count(*) AS cheques,
  CAST(sum(amount) AS DECIMAL(18,2)) AS cheque_value, count(DISTINCT bid) AS stores,
  CAST(max(custBounce) AS INTEGER) AS custBounce
FROM chq WHERE finalstatus = 'Bounced' GROUP BY bouncereason""")
CHEQUE_TRACKER_INGEST = FAULT_FLAGGED_CHEQUE_LEDGER

ACTIVE_CREDIT_CUSTOMERS = _with("SELECT * FROM active")
CREDIT_TERMS = _with("SELECT * FROM terms")
CLEAN_CREDIT_LEDGER = _with(
    "SELECT bid, amount, status, ever_bounced, repayDays, repayAttempts FROM crd_clean"
)
CREDIT_TRACKER_INGEST = _with("SELECT * FROM crd_clean")
CREDIT_BOUNCED_OPEN = _with(
    "SELECT bid, currCreditBouncedCount, currCreditBouncedValue FROM credit_agg "
    "WHERE currCreditBouncedCount IS NOT NULL"
)
CREDIT_OUTSTANDING = _with(
    "SELECT bid, currCreditOutsCount, currCreditOutsValue FROM credit_agg "
    "WHERE currCreditOutsCount IS NOT NULL"
)
CREDIT_BOUNCED_EVER = _with(
    "SELECT bid, creditEverBouncedCount, creditEverBouncedValue FROM credit_agg "
    "WHERE creditEverBouncedCount IS NOT NULL"
)
CREDIT_USAGE = _with(
    "SELECT bid, creditEverUseCount, creditEverUseValue, creditAvgRepayDays, "
    "creditAvgRepayAttempts FROM credit_agg"
)
CREDIT_FEATURES = _with("SELECT * FROM credit_features")
CREDIT_ACCOUNTS_INGEST = _with(
    "SELECT a.bid, a.creditActive, t.creditTransactionLimit, t.creditOverallLimit, t.creditProduct "
    "FROM active a JOIN terms t ON t.bid = a.bid"
)

CUSTOMER_DIRECTORY = _with("SELECT * FROM directory")
ORDER_ITEM_FACTS = _with("SELECT * FROM facts")
ORDER_METRICS = _with("SELECT * FROM metrics")
CUSTOMER_PROFILE = _with("SELECT * FROM profile")
EXCLUDE_TEST_ACCOUNTS = _with("SELECT * FROM profile_x")
CUSTOMER_SPINE = _with("SELECT * FROM spine")
CHEQUE_USAGE = """SELECT store_id,
  count(DISTINCT CASE WHEN cheque IS NOT NULL THEN attempt_date END) AS cheque_usage,
  count(DISTINCT CASE WHEN cheque IS NOT NULL THEN attempt_date END) > 5 AS cheque_customer
FROM store_visits GROUP BY store_id"""
DELIVERIES_DUE = _with("SELECT * FROM deliveries", pipeline_ctes() + DELIVERY_CTES)

ASSEMBLE_EXPOSURE = _with("SELECT * FROM exposure")
SET_CASH_CREDIT_LIMIT = _with("SELECT * FROM cash")
DELIVERY_HOLD = _with("SELECT * FROM hold")
CHEQUE_ELIGIBILITY_V0 = _with("SELECT * FROM cheque_rule")
CHEQUE_ELIGIBILITY_V1 = _with("SELECT * FROM cheque_rule", pipeline_ctes("v1"))
CHEQUE_LIMIT = _with("SELECT * FROM cheque_cap")
CREDIT_ELIGIBILITY = _with("SELECT * FROM credit_rule")
CREDIT_LIMIT = _with("SELECT * FROM limits")
REFRESH_LIMITS = CREDIT_LIMIT
DELIVERY_EXPOSURE = _with("SELECT * FROM exposed", pipeline_ctes() + DELIVERY_CTES)
CALL_LIST = _with("SELECT * FROM calls", pipeline_ctes() + DELIVERY_CTES)
CALL_REASON_COUNTS = _with(
    "SELECT callReason, count(*) AS calls, count(DISTINCT bid) AS stores, "
    "sum(order_value) AS order_value FROM calls GROUP BY callReason",
    pipeline_ctes() + DELIVERY_CTES,
)
DELIVERY_STOP_LIST = _with(
    "SELECT bid, storename, exceptions, currBouncedCount, currBouncedValue, "
    "currCreditBouncedCount, currCreditBouncedValue, totalBouncedOutstanding "
    "FROM limits WHERE deliver = 'no'"
)
SUPPORT_VIEW = _with("""SELECT bid, storename, exceptions, deliver, takeCheque, maxChequeAmountToday,
  maxChequeAmountToday AS maxChequeAmountAccepted, currBouncedCount, currBouncedValue,
  'NoPenaltyData' AS paidPenalty, totalChequesEver, totalChequesValue, everBouncedCount,
  everBouncedValue, takeCredit, creditProduct, credit_limit_today, currCreditBouncedCount,
  currCreditBouncedValue, currCreditOutsCount, currCreditOutsValue, creditTransactionLimit,
  creditOverallLimit, creditEverBouncedCount, creditEverBouncedValue, creditEverUseCount,
  creditEverUseValue FROM limits""")


# ---- comparison of the replayed older run (rule v0) with today's run (rule v1) ----------

_LIMIT_NAMES = (
    "storename", "exceptions", "order_dates", "order_value", "reattempt_pct",
    "creditTransactionLimit", "creditOverallLimit", "creditProduct", "currCreditBouncedCount",
    "currCreditBouncedValue", "currCreditOutsCount", "currCreditOutsValue",
    "creditEverBouncedCount", "creditEverBouncedValue", "creditEverUseCount",
    "creditEverUseValue", "creditAvgRepayDays", "creditAvgRepayAttempts", "totalChequesEver",
    "totalChequesValue", "avgRepayTime", "currOutsCount", "currOutsValue", "currBouncedCount",
    "currBouncedValue", "everBouncedCount", "everBouncedValue", "grandpaMax", "creditActive",
    "totalBouncedOutstanding", "deliver", "takeCheque", "maxChequeAmountToday", "takeCredit",
    "credit_limit_today",
)
_KNOWN_ON = "2017-10-28"
_EXPLAIN_COLUMNS = (
    "exceptions_x, exceptions_y, creditProduct_x, creditProduct_y, currBouncedCount_x, "
    "currBouncedCount_y, currCreditBouncedCount_x, currCreditBouncedCount_y, creditActive, "
    "reattempt_pct, totalEverBounced"
)


def _changed(c: str) -> str:
    return f"{c}_x IS DISTINCT FROM {c}_y"


def _status(c: str) -> str:
    return (
        f"CASE WHEN {c}_x IS NOT DISTINCT FROM {c}_y THEN 'nochange' "
        f"WHEN {c}_x = 'yes' THEN 'yes->no' ELSE 'no->yes' END"
    )


COMPARISON_CTES = pipeline_ctes("v1") + f""",
old AS (SELECT bid, {', '.join(_LIMIT_NAMES)} FROM (WITH {pipeline_ctes('v0', _KNOWN_ON)}
  SELECT * FROM limits)),
new AS (SELECT bid, {', '.join(_LIMIT_NAMES)} FROM limits),
aligned AS (
  SELECT o.bid, {', '.join(f'o.{c} AS {c}_x' for c in _LIMIT_NAMES)},
    {', '.join(f'n.{c} AS {c}_y' for c in _LIMIT_NAMES)}
  FROM old o LEFT JOIN new n ON n.bid = o.bid),
ctx AS (
  SELECT a.*, n.creditActive, n.reattempt_pct,
    n.everBouncedCount + n.creditEverBouncedCount AS totalEverBounced
  FROM aligned a LEFT JOIN new n ON n.bid = a.bid),
cheque_v0 AS (
  SELECT bid, takeChequeStatus, CASE
      WHEN {_changed('exceptions')} THEN 'changeInBL/WL'
      WHEN {_changed('currBouncedCount')} THEN 'BouncedChequeOutstanding'
      WHEN {_changed('currCreditBouncedCount')} THEN 'BouncedCreditOutstanding'
      WHEN totalEverBounced > 5 THEN '5+BouncesCreditCheque'
      WHEN totalEverBounced >= 3 THEN 'Too Many Cheque Bounces'
      ELSE 'Unclear' END AS why_reason, {_EXPLAIN_COLUMNS}
  FROM (SELECT *, {_status('takeCheque')} AS takeChequeStatus FROM ctx)
  WHERE takeChequeStatus <> 'nochange'),
cheque_v1 AS (
  SELECT bid, takeChequeStatus, CASE
      WHEN {_changed('exceptions')} THEN 'changeInBL/WL'
      WHEN creditActive = 'yes' THEN 'HasCreditNoCheque'
      WHEN {_changed('creditProduct')} THEN 'creditProductChange'
      WHEN {_changed('currBouncedCount')} THEN 'BouncedChequeOutstanding'
      WHEN {_changed('currCreditBouncedCount')} THEN 'BouncedCreditOutstanding'
      WHEN totalEverBounced > 5 THEN '5+BouncesCreditCheque'
      WHEN reattempt_pct > 0.25 THEN '25pctReattempt'
      WHEN totalEverBounced IN (4, 5) THEN 'RelaxedAllowedBounces'
      ELSE 'Unclear' END AS why_reason, {_EXPLAIN_COLUMNS}
  FROM (SELECT *, {_status('takeCheque')} AS takeChequeStatus FROM ctx)
  WHERE takeChequeStatus <> 'nochange'),
credit_all AS (
  SELECT bid, takeCreditStatus, CASE
      WHEN {_changed('exceptions')} THEN 'changeInBL/WL'
      WHEN NOT coalesce(creditActive = 'yes', false) THEN 'Not Activated for Credit'
      WHEN {_changed('creditProduct')} THEN 'creditProductChange'
      WHEN {_changed('currBouncedCount')} THEN 'BouncedChequeOutstanding'
      WHEN {_changed('currCreditBouncedCount')} THEN 'BouncedCreditOutstanding'
      WHEN totalEverBounced > 5 THEN '5+BouncesCreditCheque'
      WHEN reattempt_pct > 0.25 THEN '25pctReattempt'
      ELSE 'Unclear' END AS why_reason, {_EXPLAIN_COLUMNS}, takeCredit_x, takeCredit_y
  FROM (SELECT *, {_status('takeCredit')} AS takeCreditStatus FROM ctx)
  WHERE takeCreditStatus <> 'nochange'),
recent AS (
  SELECT bid, count(*) AS Amount_count, CAST(sum(amount) AS DECIMAL(18,2)) AS Amount_sum
  FROM chq
  WHERE date > DATE '{_KNOWN_ON}'
    AND bid IN (SELECT bid FROM cheque_v1 WHERE why_reason = 'HasCreditNoCheque')
  GROUP BY bid),
dual AS (
  SELECT r.bid, r.Amount_count, r.Amount_sum, c.net_collection_amount_count,
    c.net_collection_amount_sum
  FROM recent r LEFT JOIN (
    SELECT bid, count(net_collection_amount) AS net_collection_amount_count,
      CAST(sum(net_collection_amount) AS DECIMAL(18,2)) AS net_collection_amount_sum
    FROM crd_clean WHERE collected_date > DATE '{_KNOWN_ON}' GROUP BY bid) c ON c.bid = r.bid)"""

POLICY_VERSION_SNAPSHOTS = _with(
    "SELECT 'old' AS version, * FROM old UNION ALL SELECT 'new' AS version, * FROM new",
    COMPARISON_CTES,
)
COLUMN_MISMATCH_COUNTS = _with(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_changed(c)}) AS mismatches FROM aligned"
        for c in _LIMIT_NAMES
    ),
    COMPARISON_CTES,
)
RUN_COMPARISON_REVIEW = COLUMN_MISMATCH_COUNTS
COLUMN_MISMATCH_ROWS = _with(
    "SELECT bid, takeCheque_x AS old_value, takeCheque_y AS new_value FROM aligned "
    f"WHERE {_changed('takeCheque')}",
    COMPARISON_CTES,
)
CUSTOMER_SIDE_BY_SIDE = _with(
    """SELECT 'old' AS version, * FROM old WHERE bid IN (SELECT bid FROM aligned
       WHERE takeCredit_y IS NOT NULL AND takeCredit_x IS DISTINCT FROM takeCredit_y)
UNION ALL
SELECT 'new' AS version, * FROM new WHERE bid IN (SELECT bid FROM aligned
       WHERE takeCredit_y IS NOT NULL AND takeCredit_x IS DISTINCT FROM takeCredit_y)""",
    COMPARISON_CTES,
)
WHITELIST_AUDIT = _with(
    "SELECT bid, storename, deliver, takeCheque, maxChequeAmountToday, takeCredit, "
    "credit_limit_today FROM new WHERE exceptions = 'WL'",
    COMPARISON_CTES,
)
EXPLAIN_CHEQUE_CHANGES_V0 = _with("SELECT * FROM cheque_v0", COMPARISON_CTES)
EXPLAIN_CHEQUE_CHANGES_V1 = _with("SELECT * FROM cheque_v1", COMPARISON_CTES)
EXPLAIN_CREDIT_CHANGES = _with(
    "SELECT * FROM credit_all WHERE why_reason <> 'Not Activated for Credit'", COMPARISON_CTES
)
CHANGE_REASON_COUNTS = _with(
    "SELECT why_reason, count(*) AS count FROM credit_all GROUP BY why_reason", COMPARISON_CTES
)
LOSING_CHEQUE_RECENT_USE = _with("SELECT * FROM recent", COMPARISON_CTES)
DUAL_PRODUCT_USE = _with("SELECT * FROM dual", COMPARISON_CTES)
IMPACT_DETAILS = _with(
    "SELECT n.*, d.Amount_count, d.Amount_sum, d.net_collection_amount_count, "
    "d.net_collection_amount_sum FROM new n JOIN dual d ON d.bid = n.bid",
    COMPARISON_CTES,
)

# ---- published reports -----------------------------------------------------------------

SUPPLY_CHAIN_VIEW = _with("""SELECT bid AS BusinessId, storename AS "Business Name",
  '' AS chequeProfileId, '' AS creditProfileId,
  CASE takeCheque WHEN 'yes' THEN 'TRUE' WHEN 'no' THEN 'FALSE' END AS eligibleForCheque,
  maxChequeAmountToday AS currentChequeLimit, maxChequeAmountToday AS maxChequeLimit,
  currOutsCount AS outstandingBouncedCheques, currOutsValue AS outstandingBouncedChequesAmount,
  everBouncedCount AS totalBouncedCheques,
  CASE takeCredit WHEN 'yes' THEN 'TRUE' WHEN 'no' THEN 'FALSE' END AS eligibleForCredit,
  coalesce(upper(replace(creditProduct, '-', '_')), '') AS creditProvider,
  credit_limit_today AS currentCreditLimit, creditOverallLimit AS totalCreditLimit,
  creditTransactionLimit, currCreditBouncedCount AS bouncedPDC,
  currCreditOutsCount AS outstandingPDC, currCreditOutsValue AS outstandingPDCAmount,
  '' AS cheque_createdTime, '' AS cheque_lastUpdatedTime, '' AS cheque_lastUpdatedBy,
  '' AS credit_createdTime, '' AS credit_lastUpdatedTime, '' AS credit_lastUpdatedBy
FROM limits""")
DAILY_LIMITS_REFRESH = _with("SELECT *, DATE '2017-11-27' AS as_of FROM limits")
DAILY_TRIAL_RUN = _with(
    "SELECT *, maxChequeAmountToday AS maxChequeAmountAccepted, 'NoPenaltyData' AS paidPenalty, "
    "DATE '2017-11-27' AS as_of FROM limits"
)
SNAPSHOT_READ = f"SELECT *, DATE '2017-11-27' AS as_of FROM ({SUPPORT_VIEW})"
PUBLISH_REPORTS = _with(
    """SELECT 'call_list' AS report, DATE '2017-11-27' AS as_of, (SELECT count(*) FROM calls) AS row_count
UNION ALL SELECT 'support_view', DATE '2017-11-27', (SELECT count(*) FROM limits)
UNION ALL SELECT 'supply_chain_view', DATE '2017-11-27', (SELECT count(*) FROM limits)""",
    pipeline_ctes() + DELIVERY_CTES,
)
STREAMING_DELIVERIES_DUE = DELIVERIES_DUE
STREAMING_CALL_LIST = CALL_LIST
STREAMING_CHEQUE_FEATURES = CHEQUE_FEATURES

# ---- tracker side outputs --------------------------------------------------------------

CHEQUE_TRACKER_REJECTS = f"""SELECT cheque_date, businessid, amount, final_status, bounce_reason,
  replacement_days, concat_ws('; ',
    CASE WHEN TRY_CAST(amt AS DECIMAL(18,2)) IS NULL THEN 'amount is not a number' END,
    CASE WHEN dt <> '' AND d IS NULL THEN 'cheque_date in no known format' END) AS reject_reason
FROM (SELECT *, trim(replace(coalesce(amount, ''), ',', '')) AS amt, coalesce(cheque_date, '') AS dt,
        {_date('coalesce(cheque_date, \'\')', CHEQUE_FORMATS)} AS d FROM cheque_ledger)
WHERE amt <> '' AND (TRY_CAST(amt AS DECIMAL(18,2)) IS NULL OR (dt <> '' AND d IS NULL))"""

CREDIT_ACCOUNT_CONFLICTS = _with(
    "SELECT bid, count(*) AS variants FROM term_rows GROUP BY bid HAVING count(*) > 1"
)

# ---- store trust score -----------------------------------------------------------------

STORE_TRUST_SCORE = _with("""SELECT * EXCLUDE (history, score),
  CASE WHEN history THEN round(score, 2) END AS trust_score,
  CASE WHEN NOT history THEN 'new' WHEN round(score, 2) >= 80 THEN 'high' WHEN round(score, 2) >= 50 THEN 'medium' ELSE 'low' END AS trust_band
FROM (SELECT *, 100.0 - reattempt_signal * 10 - return_signal * 10 - cheque_bounce_signal * 25 - credit_bounce_signal * 20
    - cheque_replacement_signal * 5 - credit_repay_signal * 10 - open_bounce_signal * 20 AS score
  FROM (SELECT l.bid, l.storename,
      greatest(least(coalesce(l.reattempt_pct / 0.25, 0.0), 1.0), 0.0) AS reattempt_signal,
      greatest(least(coalesce(p.return_pct / 0.25, 0.0), 1.0), 0.0) AS return_signal,
      least(coalesce(l.everBouncedCount / nullif(l.totalChequesEver, 0) / 0.25, 0.0), 1.0) AS cheque_bounce_signal,
      least(coalesce(l.creditEverBouncedCount / nullif(l.creditEverUseCount, 0) / 0.25, 0.0), 1.0) AS credit_bounce_signal,
      least(coalesce(l.avgRepayTime * (l.totalChequesEver / nullif(l.everBouncedCount, 0)) / 15.0, 0.0), 1.0) AS cheque_replacement_signal,
      least(coalesce(l.creditAvgRepayDays / 30.0, 0.0), 1.0) AS credit_repay_signal,
      CASE WHEN l.totalBouncedOutstanding > 0 THEN 1.0 ELSE 0.0 END AS open_bounce_signal,
      l.order_dates + l.totalChequesEver + l.creditEverUseCount > 0 AS history
    FROM limits l LEFT JOIN (SELECT DISTINCT bid, return_pct FROM profile_x) p ON p.bid = l.bid))""")
UNLINKED_PAYMENTS = _with("""SELECT u.ledger, u.bid, u.payments, u.amount, u.open_bounces, m.suggested_bid, l.deliver,
  coalesce(u.open_bounces > 0 AND l.deliver = 'yes', FALSE) AS missed_hold
FROM (SELECT 'cheque' AS ledger, bid, count(*) AS payments, CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
    count(*) FILTER (finalstatus = 'Bounced' AND custBounce = 1) AS open_bounces FROM chq GROUP BY bid
  UNION ALL SELECT 'credit', bid, count(*), CAST(sum(amount) AS DECIMAL(38,2)), count(*) FILTER (status = 'Bounced')
  FROM crd_clean GROUP BY bid) u
LEFT JOIN (SELECT lower(trim(businessid, ' ')) AS loose, min(businessid) AS suggested_bid
  FROM businesses GROUP BY 1 HAVING count(DISTINCT businessid) = 1) m ON m.loose = lower(trim(u.bid, ' '))
LEFT JOIN limits l ON l.bid = m.suggested_bid
WHERE NOT EXISTS (SELECT 1 FROM businesses b WHERE b.businessid = u.bid)""")
CHEQUE_RULE_BACKTEST = _with("""SELECT *, CASE WHEN exceptions = 'WL' THEN 'yes'
    WHEN exceptions = 'BL' OR prior_cheque_bounces >= 3 OR prior_cheque_bounces + prior_credit_bounces > 5 THEN 'no'
    ELSE 'yes' END AS takeCheque
FROM (SELECT d.*,
    (SELECT count(*) FROM chq c WHERE c.bid = d.bid AND c.custBounce = 1 AND c.date < d.date) AS prior_cheque_bounces,
    (SELECT count(*) FROM credit_ledger c WHERE c.cust_id = d.bid AND c.ever_bounced = 'Yes'
      AND CAST(coalesce(try_strptime(c.cheque_collected_date, '%Y-%m-%d'), try_strptime(c.cheque_collected_date, '%m/%d/%Y')) AS DATE) < d.date
    ) AS prior_credit_bounces,
    coalesce((SELECT min(list_name) FROM cheque_exceptions e WHERE e.businessid = d.bid AND e.list_name IN ('BL', 'WL')
      AND e.added_at < CAST(d.date AS TIMESTAMP)), 'NONE') AS exceptions
  FROM (SELECT bid, date, count(*) AS cheques, CAST(sum(amount) AS DECIMAL(38,2)) AS cheque_value,
      count(*) FILTER (custBounce = 1) AS bounced,
      CAST(coalesce(sum(amount) FILTER (custBounce = 1), 0) AS DECIMAL(38,2)) AS bounced_value
    FROM chq WHERE date IS NOT NULL AND bid IN (SELECT bid FROM spine) GROUP BY ALL) d)""")
