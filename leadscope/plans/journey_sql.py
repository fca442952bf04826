"""Independent SQL statement (DuckDB dialect) of the customer journey, with the job's default parameters."""

from .broadcast_sql import _EXCLUDED, _json_scalar

CUSTOMER_JOURNEY_SQL = f"""
with ev as (select e.*, s.broadcast_event, {_json_scalar('e.data', 'agent_name')} as agent from crm_events e left join brand_settings s using (dataset)),
c as (select dataset, internal_customer_id from lead_profiles union select dataset, internal_customer_id from crm_events)
select c.dataset, c.internal_customer_id,
  (select min(_created_at) from lead_profiles p where p.dataset = c.dataset and p.internal_customer_id = c.internal_customer_id) as primer_registro,
  (select min(timestamp) from ev where ev.dataset = c.dataset and ev.internal_customer_id = c.internal_customer_id and name = 'chat_inbound_message_received') as primer_mensaje,
  (select min(timestamp) from ev where ev.dataset = c.dataset and ev.internal_customer_id = c.internal_customer_id and name = broadcast_event) as primera_difusion,
  (select min(timestamp) from ev where ev.dataset = c.dataset and ev.internal_customer_id = c.internal_customer_id
    and name = 'chat_outbound_message_sent' and agent is not null and agent not in ({_EXCLUDED})) as primer_comercial,
  (select min(fecha) from erp_sales v where v.dataset = c.dataset and v.cio_matching = c.internal_customer_id) as primera_venta,
  (select count(distinct documento) from erp_sales v where v.dataset = c.dataset and v.cio_matching = c.internal_customer_id) as ventas
from c"""
