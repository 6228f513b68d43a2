"""Generators for small random tables with a high density of edge cases.

All names, addresses, readings and malformed strings are synthetic. Values are sampled from short
lists so that ties and boundary values are common, and the first key of each entity is a hot key.
"""

import random
from datetime import date, datetime, timedelta

from chartwork.model.tracker import OPEN_ENDED
from chartwork.plans.parameters import CATCH_ALL_PATIENT_ID

ONE_MICROSECOND = timedelta(microseconds=1)
UNKNOWN_KEY = 9_000_000_001
# Month ends, leap days, a DST transition, and timestamps 24 hours, 720 hours and six months apart.
EDGE_CASE_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 8, 31, 10, 30),
    datetime(2024, 9, 1, 10, 30),
    datetime(2024, 9, 30, 10, 30),
    datetime(2024, 12, 1),
    datetime(2025, 1, 1),
    datetime(2025, 2, 28, 10, 30),
    datetime(2025, 3, 1),
    datetime(2025, 12, 1),
    datetime(2026, 1, 1),
]
EDGE_CASE_DATES = sorted(
    {ts.date() for ts in EDGE_CASE_TIMESTAMPS} | {date(2025, 1, 31), date(2025, 9, 30)}
)
DATE_KEYS = [int(f"{day:%Y%m%d}") for day in EDGE_CASE_DATES] + [
    20250702,
    20250703,
    20250924,
    20251001,
]
BAD_DATE_KEYS = [
    None,
    None,
    0,
    -1,
    2024011,
    20191231,
    20240230,
    20241301,
    20360101,
    99991231,
]
VALID_NUMERIC_STRINGS = [
    "100",
    "100",
    "100",
    "120",
    "80",
    "120.000001",
    "79.999999",
    "0",
    "007",
    "999999999.5",
]
INVALID_NUMERIC_STRINGS = [
    None,
    "",
    " 72",
    "72\n",
    "37,2",
    "-1",
    "1e2",
    "NaN",
    "７２",
    "1.",
    "1234567890",
]
DOSAGES = [
    "20mg twice daily",
    " 0.125 MG Once Daily  ",
    "999999.999mg twice daily",
    "5mg  once daily",
    "5mg once daily\n",
    "5mg twİce daily",
    "1234567mg once daily",
    "½ tablet",
    "",
    None,
]


class RandomSampler(random.Random):
    """Random number generator with sampling helpers for the test tables."""

    def one(self, *options):
        return self.choice(options)

    def mostly(self, common_values, *edge_cases):
        """Sample from ``common_values``, or from ``edge_cases`` 12% of the time."""
        return (
            self.choice(edge_cases)
            if self.random() < 0.12
            else self.choice(common_values)
        )

    def key(self, keys, *edge_cases):
        """Sample a key, forcing the first one a third of the time to simulate skew."""
        return keys[0] if self.random() < 1 / 3 else self.mostly(keys, *edge_cases)

    def instant(self, *edge_cases):
        timestamp = (
            self.choice(EDGE_CASE_TIMESTAMPS)
            + self.one(0, 0, 0, 1, -1) * ONE_MICROSECOND
        )
        return self.mostly([timestamp], *edge_cases) if edge_cases else timestamp

    def redelivered(self, rows):
        with_duplicates = rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * 20
        self.shuffle(with_duplicates)
        return with_duplicates


def tables(seed):
    """Generate rows for all twelve source tables, keyed by table name."""
    rng = RandomSampler(seed)
    raw_tables = {**_generate_clinical_tables(rng), **_generate_feeds(rng)}
    return {
        **{name: rng.redelivered(rows) for name, rows in raw_tables.items()},
        **_generate_star_tables(rng),
    }


def _generate_clinical_tables(rng):
    patient_ids = [
        CATCH_ALL_PATIENT_ID.lower(),
        "",
        "￮",
        "😀",
        *(f"p{n}" for n in range(80)),
    ]
    practitioner_ids = [*(f"d{n}" for n in range(24)), "p1"]
    encounter_ids = [f"e{n}" for n in range(260)]
    return {
        "patient": [
            {
                "id": patient_id,
                "identifier": rng.mostly(
                    [f"M{n}"], None, "M1", "M2", " m3 ", "", "é" * 256
                ),
                "name": rng.mostly(
                    [f"Name {n}", "Åsa Vale"], None, " ÅSA VALE", "Asa Vale", " "
                ),
                "gender": rng.mostly(["Female", "Male"], None, "", "😀" * 10, "x" * 11),
                "birth_date": rng.mostly(
                    [date(1980 + n % 40, 3, 1), date(2004, 2, 29)],
                    None,
                    date(2025, 1, 1),
                ),
                "telecom": rng.mostly(
                    [f"t{n}"], None, "", " ", "T5", "M7", "\tt6", "t9 "
                ),
                "active": rng.mostly([True], False, None),
                "created_at": rng.instant(None),
            }
            for n, patient_id in enumerate(patient_ids)
        ],
        "practitioner": [
            {
                "id": practitioner_id,
                "identifier": rng.mostly([f"L{n}"], None, "L1", "L2"),
                "name": rng.mostly(["Kit Moss"], None, "n" * 255, "n" * 256),
                "specialty": rng.mostly(["Urology", "Oncology", "urology "], None, ""),
                "created_at": rng.instant(None),
            }
            for n, practitioner_id in enumerate(practitioner_ids)
        ],
        "encounter": [
            {
                "id": encounter_id,
                "patient_id": rng.key(patient_ids[:70], None, "nobody"),
                "practitioner_id": rng.key(practitioner_ids, None, "nobody"),
                "status": rng.mostly(
                    ["finished", "planned", "cancelled"], None, "", "s" * 51
                ),
                "encounter_date": rng.instant(None),
                "created_at": rng.instant(None),
            }
            for encounter_id in encounter_ids
        ],
        "observation": [
            {
                "id": f"o{n}" if n else "e0",
                "patient_id": rng.key(patient_ids[:12], None, "nobody"),
                "encounter_id": rng.key(encounter_ids, None, None, "nowhere"),
                "type": rng.key([observation_type], None, "", "Pulse", "t" * 256),
                "value": rng.mostly(VALID_NUMERIC_STRINGS, *INVALID_NUMERIC_STRINGS),
                "unit": rng.mostly([unit], None, "", "lb", "u" * 51),
                "recorded_at": rng.instant(None),
            }
            for n in range(900)
            for observation_type, unit in [
                rng.one(
                    ("pulse", "bpm"),
                    ("systolic pressure", "mmHg"),
                    ("body weight", "kg"),
                )
            ]
        ],
        "medication_request": [
            {
                "id": f"m{n}",
                "patient_id": rng.key(patient_ids, None, "nobody"),
                "practitioner_id": rng.key(
                    practitioner_ids[:18], None, "nobody", f"locum{n}"
                ),
                "medication_name": rng.key(
                    [*"ABCDEFGH", "a", "A "], None, "", "😀", "￮"
                ),
                "dosage": rng.choice(DOSAGES),
                "status": rng.mostly(["active", "active", "completed"], None, "Active"),
                "created_at": rng.instant(None),
            }
            for n in range(400)
        ],
    }


_PERSON_IDS = [f"E{n}" for n in range(25)]
_TASK_CODES = [f"T{n}" for n in range(1, 21)]
_CADENCES = ["once", "daily", "weekly", "monthly"]


def _generate_person(rng):
    first_name, last_name = rng.mostly(
        [("Kit", "Moss")], ("Ann Lee", "Ray"), ("Ann", "Lee Ray")
    )
    return {
        "first_name": first_name,
        "last_name": last_name,
        "department": rng.mostly(["Ops", None], "ops", "", "Legal"),
        "role_title": rng.mostly([None], "Clerk", "r" * 101),
        "person_status": rng.mostly(["active"], "inactive", "suspended", "Active"),
    }


def _generate_task(rng):
    return {
        "task_title": rng.one("Audit", "Audit", "Sweep"),
        "task_description": rng.mostly([None], "", "Mind the step"),
        "cadence": rng.mostly(_CADENCES, "yearly", "Weekly"),
        "max_occurrences": rng.mostly([3, 12], 0, -5, 1, 101, 32768, 2**31 - 1),
        "priority": rng.mostly(["normal"], "high", "urgent"),
    }


def _generate_star_tables(rng):
    person_versions = []
    for person_id in _PERSON_IDS[:20]:
        starts = sorted(
            rng.sample(
                EDGE_CASE_DATES,
                12 if person_id == _PERSON_IDS[0] else rng.randint(1, 3),
            )
        )
        ends = [start - timedelta(days=1) for start in starts[1:]] + [OPEN_ENDED]
        for start, end in zip(starts, ends):
            expiry = rng.one(end, end, end, OPEN_ENDED, rng.choice(EDGE_CASE_DATES))
            dates = {"effective_date": start, "expiry_date": expiry}
            is_current = rng.mostly([end == OPEN_ENDED], True, False)
            person_versions.append(
                {
                    "person_id": person_id,
                    "is_current": is_current,
                    **dates,
                    **_generate_person(rng),
                }
            )
    person_keys = range(len(person_versions), 0, -1)
    task_keys = range(1, 15)
    occurrences = []
    for key in range(1, 201):
        task_key = rng.key(task_keys[:12], UNKNOWN_KEY)
        index = 1 + sum(row["task_definition_key"] == task_key for row in occurrences)
        date_roles = ("assigned", "due", "completed")
        occurrences.append(
            {
                "occurrence_key": key,
                "task_definition_key": task_key,
                "assignee_person_key": rng.key(
                    person_keys, None, None, None, UNKNOWN_KEY
                ),
                "status_key": rng.mostly([1, 2, 3, 3, 3], 0, 4),
                **{
                    f"{role}_date_key": rng.mostly(DATE_KEYS, *BAD_DATE_KEYS)
                    for role in date_roles
                },
                "occurrence_id": f"T{task_key}-OCC-{index:02d}",
                "occurrence_index": rng.mostly([index], 0, -1, 2, 32767),
                "days_to_complete": rng.one(None, 0, 0, 1, -1, -3),
                "days_from_assignment": rng.one(None, 0, 1, 2, 5, -2),
                "is_overdue": rng.one(True, False, False),
                "updated_on": rng.instant(),
            }
        )
    return {
        "dim_person": [
            {"person_key": n, **row} for n, row in enumerate(person_versions, start=1)
        ],
        "dim_task_definition": [
            {"task_definition_key": key, "task_code": f"T{key}", **_generate_task(rng)}
            for key in task_keys
        ],
        "fact_task_occurrence": occurrences,
        "fact_status_change": [
            {
                "change_key": key,
                "occurrence_key": rng.key(range(1, 150), UNKNOWN_KEY),
                "task_definition_key": rng.key(task_keys, UNKNOWN_KEY),
                "changed_by_person_key": rng.key(person_keys, None, UNKNOWN_KEY),
                "from_status_key": rng.mostly([None, 1, 2, 3], 0, -1),
                "to_status_key": rng.mostly([1, 2, 3], 4, -1),
                "change_date_key": rng.mostly(
                    [int(f"{changed_at:%Y%m%d}")], *BAD_DATE_KEYS
                ),
                "changed_at": changed_at,
            }
            for key in range(1, 301)
            for changed_at in [
                min(rng.instant(datetime(2019, 12, 31)), EDGE_CASE_TIMESTAMPS[-4])
            ]
        ],
    }


def _generate_feeds(rng):
    occurrence_ids = [
        f"{task_code}-OCC-{index:02d}"
        for task_code in _TASK_CODES
        for index in range(1, 5)
    ]
    log_timestamps = [
        EDGE_CASE_TIMESTAMPS[-2] - ONE_MICROSECOND,
        EDGE_CASE_TIMESTAMPS[-2],
        EDGE_CASE_TIMESTAMPS[-1],
    ]
    return {
        "person_feed": [
            {
                "change_id": n,
                "person_id": rng.key(
                    _PERSON_IDS[:6] + _PERSON_IDS[15:], None, "i" * 65
                ),
                **_generate_person(rng),
                **rng.mostly([{}], {"person_status": None}, {"last_name": None}),
                "email": rng.mostly([None], "m" * 150, "m" * 151),
                "effective_date": rng.mostly(EDGE_CASE_DATES, None),
            }
            for n in range(120)
        ],
        "task_feed": [
            {
                "change_id": n,
                "task_code": rng.key(_TASK_CODES, None, "c" * 100, "c" * 101),
                **_generate_task(rng),
                **rng.mostly(
                    [{}], {"priority": None}, {"task_title": None}, {"cadence": None}
                ),
                "is_active": rng.mostly([True, None], False),
                "start_date": rng.mostly(
                    EDGE_CASE_DATES, None, date(2035, 12, 30), date(2019, 12, 31)
                ),
                "assignee_person_id": rng.key(_PERSON_IDS, None, "nobody"),
                "logged_at": rng.instant(datetime(2036, 1, 1)),
            }
            for n in range(70)
        ],
        "status_feed": [
            {
                "event_id": n,
                "occurrence_id": rng.key(
                    occurrence_ids, None, "t1-occ-01", "c" * 100 + "-OCC-01"
                ),
                "status_code": rng.mostly(
                    ["not_started", "in_progress", "in_progress", "completed"],
                    None,
                    "Completed",
                ),
                "changed_by_person_id": rng.key(_PERSON_IDS, None, "nobody"),
                "changed_at": rng.instant(None, datetime(2036, 1, 1)),
                "change_reason": rng.one(None, "", "Waiting for parts"),
                "logged_at": rng.choice(log_timestamps),
            }
            for n in range(500)
        ],
    }
