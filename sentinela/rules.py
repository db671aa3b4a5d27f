"""Business rules as data: valid ranges, triage classes, labels and bands.

The three generations of the monitoring service disagree on some thresholds,
so every job takes its rule set as an argument and these are the defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

# Sensor ids of the long readings table.
HEAD_COUNT = 1  # camera head count
ROOM = 2  # room sensor: temperature (unit 1) or humidity (unit 2)
SPO2 = 3  # pulse oximeter
BODY_TEMPERATURE = 4  # thermometer
CHECK_IN = 5  # biometric check-in; the reading is the patient's token

# Units of measure.
CELSIUS = 1
PERCENT = 2
UNIT_LABELS = {CELSIUS: "°C", PERCENT: "%"}


@dataclass(frozen=True)
class Range:
    """Inclusive bounds of a valid value."""

    low: float
    high: float


# Ranges used by the dashboard marts: SpO2 0-100 and body temperature 34-42.
MART_VITAL_RANGES = {SPO2: Range(0, 100), BODY_TEMPERATURE: Range(34, 42)}

# Trusted-zone range rules, keyed by (sensor, unit).  A None unit is the rule
# for rows whose unit is missing.  Sensors without a rule are kept.
TRUSTED_READING_RULES = {
    (HEAD_COUNT, "any"): Range(0, 300),
    (ROOM, CELSIUS): Range(12, 37),
    (ROOM, PERCENT): Range(10, 95),
    (ROOM, None): Range(12, 37),
}

# Ranges of the visit repair: site ids, body temperature and SpO2.
VISIT_SITE_RANGE = Range(1, 34)
VISIT_TEMPERATURE_RANGE = Range(35, 42)
VISIT_SPO2_RANGE = Range(70, 100)

# Triage classes in priority order: (label, colour).  The conditions that pick
# each class live in functions.classify.severity_label, in the same order.
SEVERITY_CLASSES = [
    ("Emergência - Oxigenação Crítica", "#8B0000"),
    ("Emergência - Febre Hipertermia", "#DC143C"),
    ("Alerta - Hipotermia e Hipoxemia", "#FF4500"),
    ("Alerta - Febre Alta e Oxigenação Reduzida", "#FF8C00"),
    ("Atenção - Febre e Oximetria Reduzida", "#FFA500"),
    ("Atenção - Febre", "#FFD700"),
    ("Atenção - Oxigenação Baixa", "#32CD32"),
    ("Atenção - Temperatura Baixa", "#4169E1"),
    ("Normal - Sem Alertas", "#008000"),
]

# The older six-class vital-sign profile in priority order: (label, colour).
LEGACY_PROFILE_CLASSES = [
    ("Febre muito alta", "red"),
    ("Temp. baixa + Oxigenação baixa", "purple"),
    ("Temperatura alta + Oxigenação baixa", "red"),
    ("Temperatura alta", "orange"),
    ("Oxigenação baixa", "brown"),
    ("Normal", "blue"),
]

# Humidity labels of the humidity mart (over 60, under 40, otherwise).
HUMIDITY_ABOVE = "Umidade ACIMA do limite"
HUMIDITY_BELOW = "Umidade ABAIXO do limite"
HUMIDITY_WITHIN = "Umidade dentro do limite"

# Age bands: (lowest age, highest age, label); older or unknown ages are '60+'.
AGE_BANDS = [(0, 12, "0–12"), (13, 17, "13–17"), (18, 39, "18–39"), (40, 59, "40–59")]
AGE_BAND_OTHER = "60+"

# Hour-band edges, half-open: [0,6), [6,9), ..., [21,24).
HOUR_BAND_EDGES = [0, 6, 9, 12, 15, 18, 21, 24]

# Portuguese three-letter month names, January first.
MONTH_ABBREVIATIONS = ["Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"]
# Portuguese three-letter weekday names, Sunday first.
WEEKDAY_ABBREVIATIONS = ["Dom", "Seg", "Ter", "Qua", "Qui", "Sex", "Sáb"]

# Colours of drawn words by sentiment, and the colour of any other sentiment.
SENTIMENT_COLOURS = {"positivo": "#28a745", "negativo": "#dc3545", "neutro": "#ffc107"}
SENTIMENT_OTHER_COLOUR = "#6c757d"

# Procedure descriptions (after text cleaning) and their category.
PROCEDURE_CATEGORIES = {
    "ATENDIMENTO MEDICO EM UNIDADE DE PRONTO ATENDIMENTO": "PRONTO ATENDIMENTO",
    "ATENDIMENTO DE URGENCIA C OBSERVACAO ATE 24 HORAS EM ATENCAO ESPECIALIZADA": "URGENCIA/OBSERVACAO",
    "ACOLHIMENTO COM CLASSIFICACAO DE RISCO": "ACOLHIMENTO",
}

# Literal rewrites of review site names, applied in this order, then trimmed.
REVIEW_NAME_REWRITES = [(" III", ""), ("UPA -", "UPA"), ("/UBS", ""), (" - EMERGENCY CARE UNIT", "")]

# Default text for a review without text.
EMPTY_REVIEW_TEXT = "Avaliação não preenchida"
