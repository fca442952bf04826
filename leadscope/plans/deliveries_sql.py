"""Independent SQL statements (DuckDB dialect) of the delivery reports, default parameters."""

from datetime import datetime, timedelta

from .deliveries import DEFAULT_AS_OF, DEFAULT_CUT, DEFAULT_DATASET, DEFAULT_DAYS

_SINCE = datetime.fromisoformat(DEFAULT_AS_OF) - timedelta(days=DEFAULT_DAYS)

DELIVERIES_INGEST_SQL = """
select distinct on (delivery_id) delivery_id, dataset, created_at, campaign_name, action_name, metric,
  last_metric, recipient, delivery_type, subject
from mail_deliveries"""

DELIVERIES_RECENT_CTE = f"""
with clean as ({DELIVERIES_INGEST_SQL}),
recent as (
  select delivery_id, dataset, created_at, cast(timezone('UTC', created_at) as date) as date, campaign_name,
    action_name, metric, last_metric, recipient, delivery_type, subject
  from clean where dataset = '{DEFAULT_DATASET}' and created_at >= TIMESTAMPTZ '{_SINCE}+00'
  order by created_at desc, delivery_id asc limit {DEFAULT_CUT})"""

DELIVERIES_RECENT_SQL = DELIVERIES_RECENT_CTE + " select * from recent"

DELIVERY_KPIS_SQL = DELIVERIES_RECENT_CTE + """
select cast(count(*) as bigint) as eventos, cast(count(distinct campaign_name) as bigint) as campanas,
  cast(count(distinct recipient) as bigint) as recipients,
  cast(count(*) filter (where metric = 'delivered') as bigint) as delivered,
  cast(count(*) filter (where metric = 'opened') as bigint) as opened,
  cast(count(*) filter (where metric = 'clicked') as bigint) as clicked,
  case when count(*) filter (where metric = 'delivered') > 0
       then count(*) filter (where metric = 'opened') * 100.0 / count(*) filter (where metric = 'delivered')
  end as open_rate
from recent"""

DELIVERIES_BY_METRIC_SQL = DELIVERIES_RECENT_CTE + """
select metric, cast(count(*) as bigint) as n from recent where metric is not null group by metric"""

DELIVERIES_BY_DAY_SQL = DELIVERIES_RECENT_CTE + """
select date, cast(count(*) as bigint) as n from recent group by date"""

TOP_CAMPAIGNS_SQL = DELIVERIES_RECENT_CTE + """
select campaign_name, cast(count(metric) as bigint) as eventos,
  cast(count(*) filter (where metric = 'delivered') as bigint) as delivered,
  cast(count(*) filter (where metric = 'opened') as bigint) as opened,
  cast(count(*) filter (where metric = 'clicked') as bigint) as clicked
from recent where campaign_name is not null group by campaign_name
order by eventos desc, campaign_name asc limit 20"""

# Exact distinct counts; the approximate job must stay within its error bound of these.
CAMPAIGN_RECIPIENTS_EXACT_SQL = """
select dataset, campaign_name, cast(count(distinct recipient) as bigint) as recipients_aprox
from mail_deliveries where campaign_name is not null group by dataset, campaign_name"""

DELIVERIES_STREAM_DAILY_SQL = """
select dataset, cast(timezone('UTC', created_at) as date) as date, metric,
  cast(count(distinct delivery_id) as bigint) as n
from mail_deliveries group by all"""
