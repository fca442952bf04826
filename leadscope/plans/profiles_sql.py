"""Independent SQL statements (DuckDB dialect) of the profile, event and
identity queries."""

from .broadcast_sql import _json_scalar, _trim

_REST = ["brand", "id", "gochat_users_ns", "model_requested", "etapa_funnel", "clasificacion_de_lead", "nombre",
         "apellido", "last_name", "first_name_wpp", "agente_asignado", "origen_lead", "promo", "promo_aceptada",
         "actitud_preaprobacion", "objecion_preaprobacion"]

LATEST_PROFILES_SQL = f"""
select * from lead_profiles
qualify row_number() over (partition by dataset, internal_customer_id
  order by _created_at desc, {', '.join(f'{c} desc nulls last' for c in _REST)}) = 1"""

LATEST_PROFILES_UPSERT_SQL = """
select internal_customer_id, dataset, _created_at, promo, promo_aceptada, agente_asignado from lead_profiles
qualify row_number() over (partition by dataset, internal_customer_id
  order by _created_at desc, promo desc nulls last, promo_aceptada desc nulls last,
           agente_asignado desc nulls last) = 1"""

EVENT_PAYLOAD_FIELDS_SQL = f"""
select event_id, name, coalesce(json_valid(data), false) as json_ok,
  {_json_scalar('data', 'agent_name')} as agent_name,
  {_json_scalar('data', 'message_template')} as message_template,
  {_json_scalar('data', 'campaign')} as campaign
from (select distinct on (event_id) * from crm_events)"""

EVENTS_INGEST_SQL = """
select distinct on (event_id) event_id, dataset, internal_customer_id, timestamp, name, data
from crm_events where data is null or json_valid(data)"""

PROFILES_INGEST_SQL = """
select internal_customer_id, dataset, max(_created_at) as _created_at, cast(count(*) as bigint) as n_versions
from (select distinct * from lead_profiles) group by internal_customer_id, dataset"""

CUSTOMER_IDENTITY_GROUPS_SQL = """
with recursive keys as (
  select distinct internal_customer_id as c, 'p:' || regexp_replace(id, '[^0-9]', '', 'g') as k
  from lead_profiles where regexp_replace(id, '[^0-9]', '', 'g') <> ''
  union
  select distinct internal_customer_id, 'c:' || gochat_users_ns from lead_profiles where gochat_users_ns <> ''),
nodes as (select distinct internal_customer_id as c from lead_profiles),
edges as (select distinct a.c as x, b.c as y from keys a join keys b using (k)),
reach(x, y) as (
  select c, c from nodes
  union
  select r.x, e.y from reach r join edges e on r.y = e.x),
groups as (select x as internal_customer_id, min(y) as group_id from reach group by x)
select internal_customer_id, group_id, cast(count(*) over (partition by group_id) as bigint) as group_size
from groups"""

LEAD_STAGE_HISTORY_SQL = f"""
with v as (
  select dataset, internal_customer_id, _created_at as t, max(nullif(lower({_trim('etapa_funnel')}), '')) as etapa
  from lead_profiles group by all),
r as (
  select *, row_number() over (partition by dataset, internal_customer_id order by t)
    - row_number() over (partition by dataset, internal_customer_id, etapa order by t) as island from v),
runs as (
  select dataset, internal_customer_id, etapa, min(t) as desde, count(*) as versiones
  from r group by dataset, internal_customer_id, etapa, island)
select dataset, internal_customer_id, desde, lead(desde) over (partition by dataset, internal_customer_id order by desde) as hasta, etapa, versiones
from runs"""
