"""Schema definitions for the five clinical tables."""

from chartwork.model.table import (
    BOOLEAN,
    DATE,
    TEXT,
    TIMESTAMP,
    Field,
    Generated,
    Table,
)

_ID = Field(
    "id", TEXT, required=True, default=Generated.UUID, comment="Lower-case UUID."
)
_ACTIVE = Field("active", BOOLEAN, default=True)
_CREATED_AT = Field("created_at", TIMESTAMP, default=Generated.LOAD_TIME)

PATIENT = Table(
    "patient",
    "A registered patient.",
    (
        _ID,
        Field("identifier", TEXT, 255, required=True, comment="Medical record number."),
        Field("name", TEXT, 255, required=True),
        Field("gender", TEXT, 10),
        Field("birth_date", DATE),
        Field("address", TEXT),
        Field("telecom", TEXT, 255),
        _ACTIVE,
        _CREATED_AT,
    ),
    unique=("identifier",),
    redelivered=True,
)

PRACTITIONER = Table(
    "practitioner",
    "A clinician.",
    (
        _ID,
        Field("identifier", TEXT, 255, required=True, comment="Licence number."),
        Field("name", TEXT, 255, required=True),
        Field("specialty", TEXT, 255),
        Field("telecom", TEXT, 255),
        _ACTIVE,
        _CREATED_AT,
    ),
    unique=("identifier",),
    redelivered=True,
)

ENCOUNTER = Table(
    "encounter",
    "A visit, whether booked, held or cancelled.",
    (
        _ID,
        Field("patient_id", TEXT, required=True, parent=PATIENT),
        Field("practitioner_id", TEXT, parent=PRACTITIONER),
        Field("status", TEXT, 50, required=True),
        Field("encounter_date", TIMESTAMP, default=Generated.LOAD_TIME),
        Field("reason", TEXT),
        _CREATED_AT,
    ),
    redelivered=True,
)

OBSERVATION = Table(
    "observation",
    "A measurement taken at a visit, at home or by a device.",
    (
        _ID,
        Field("patient_id", TEXT, required=True, parent=PATIENT),
        Field("encounter_id", TEXT, parent=ENCOUNTER),
        Field("type", TEXT, 255, required=True),
        Field(
            "value",
            TEXT,
            255,
            required=True,
            comment="Text, even when it holds a number.",
        ),
        Field("unit", TEXT, 50),
        Field("recorded_at", TIMESTAMP, default=Generated.LOAD_TIME),
    ),
    redelivered=True,
)

MEDICATION_REQUEST = Table(
    "medication_request",
    "A prescription.",
    (
        _ID,
        Field("patient_id", TEXT, required=True, parent=PATIENT),
        Field("practitioner_id", TEXT, required=True, parent=PRACTITIONER),
        Field("medication_name", TEXT, 255, required=True),
        Field("dosage", TEXT, 255),
        Field("status", TEXT, 50, required=True),
        _CREATED_AT,
    ),
    redelivered=True,
)

# In foreign key dependency order: parent tables first.
CLINICAL_TABLES = (PATIENT, PRACTITIONER, ENCOUNTER, OBSERVATION, MEDICATION_REQUEST)
