"""Declared schemas of the input tables (files are never read with inference)."""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(spec: str) -> StructType:
    types = {"string": StringType(), "timestamp": TimestampType(), "date": DateType(),
             "bigint": LongType(), "int": IntegerType(), "boolean": BooleanType(),
             "array<string>": ArrayType(StringType())}
    fields = []
    for part in spec.split(","):
        name, kind = part.strip().split(" ", 1)
        fields.append(StructField(name, types[kind.strip()], True))
    return StructType(fields)


LEAD_PROFILES = _schema(
    "internal_customer_id string, dataset string, brand string, id string, gochat_users_ns string, "
    "_created_at timestamp, model_requested string, etapa_funnel string, clasificacion_de_lead string, "
    "nombre string, apellido string, last_name string, first_name_wpp string, agente_asignado string, "
    "origen_lead string, promo string, promo_aceptada string, actitud_preaprobacion string, "
    "objecion_preaprobacion string")

CRM_EVENTS = _schema(
    "event_id string, dataset string, internal_customer_id string, timestamp timestamp, name string, data string")

MAIL_DELIVERIES = _schema(
    "delivery_id string, dataset string, created_at timestamp, campaign_name string, action_name string, "
    "metric string, last_metric string, recipient string, delivery_type string, subject string")

CRM_FOLDERS = _schema(
    "folder_id string, dataset string, fecha date, estado string, marca string, modelo string, "
    "vendedor string, score_desc string, fase string, rubro string, contactociudad string, fecha_ins timestamp")

ERP_SALES = _schema(
    "documento bigint, dataset string, fecha date, modelo string, sucursal string, vendedor string, "
    "origen_lead string, grupo_suborigen string, suborigen string, etapa_funnel string, "
    "etapa_funnel_sale string, dias_hasta_venta bigint, match_type string, cio_matching string")

BRAND_SETTINGS = _schema(
    "brand string, dataset string, broadcast_event string, promo_value string, requires_accepted_flag boolean, "
    "has_objection boolean, has_attitude boolean, large_table boolean, lead_zone string, broadcast_zone string")

MODEL_RULES = _schema(
    "brand string, rule_set string, position int, kind string, patterns array<string>, output string")

SCHEMAS = {
    "lead_profiles": LEAD_PROFILES,
    "crm_events": CRM_EVENTS,
    "mail_deliveries": MAIL_DELIVERIES,
    "crm_folders": CRM_FOLDERS,
    "erp_sales": ERP_SALES,
    "brand_settings": BRAND_SETTINGS,
    "model_rules": MODEL_RULES,
}
