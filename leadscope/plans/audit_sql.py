"""Independent SQL statement (DuckDB dialect) of the input audit."""

from .broadcast_sql import _trim

_TABLES = ("lead_profiles", "crm_events", "mail_deliveries", "crm_folders", "erp_sales")


def _control(table: str, control: str, fails: str) -> str:
    return f"select '{table}' as tabla, dataset, '{control}' as control, count(*) as filas, count(*) filter ({fails}) as malas from {table} t group by dataset"


def _unknown(customer: str) -> str:
    return f"{customer} is not null and not exists (select 1 from lead_profiles p where p.dataset = t.dataset and p.internal_customer_id = t.{customer})"


INPUT_AUDIT_SQL = """
with known as (
  select broadcast_event as name from brand_settings where broadcast_event is not null
  union select unnest(['chat_outbound_message_sent', 'chat_inbound_message_received', 'chat_outbound_template_failed']))
""" + "\nunion all\n".join([
    *[f"select '{t}' as tabla, dataset, 'repetida' as control, n as filas, n - d as malas from (select dataset, count(*) as n from {t} group by dataset) join (select dataset, count(*) as d from (select distinct * from {t}) group by dataset) using (dataset)" for t in _TABLES],
    *[_control(t, "marca_desconocida", "dataset not in (select dataset from brand_settings)") for t in _TABLES],
    _control("crm_events", "json_invalido", "data is not null and not json_valid(data)"),
    _control("crm_events", "nombre_parecido", f"name not in (select name from known) and lower({_trim('name')}) in (select name from known)"),
    _control("crm_events", "cliente_desconocido", _unknown("internal_customer_id")),
    _control("erp_sales", "cliente_desconocido", _unknown("cio_matching"))])
