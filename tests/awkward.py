"""Generate small test tables that consist mostly of edge cases. All text is synthetic.

Values are sampled from short lists so that ties, collisions and malformed data are common: IDs repeat across
tenants, versions tie on everything but the payload, cursors form cycles, and bodies are deliberately truncated.
"""

import json
from datetime import datetime
from random import Random

from crm_lake.plans.defaults import EXAMPLE_TENANT
from crm_lake.schemas import RESOURCES
from tests.support import (
    make_timestamp,
    make_batch_id,
    body,
    make_commit,
    make_association_page,
    make_page,
    make_run,
    make_watermark,
)

TENANTS = [EXAMPLE_TENANT, EXAMPLE_TENANT.upper(), "o'Neil 50%/Süd "]
STATUSES = ["completed"] * 3 + [
    "running",
    "pending",
    "failed",
    "paused",
    "pausing",
    "cancelling",
    "cancelled",
]
IDS = ["", "0", "1", "10", "11", "2", "21", "3", "4", "5", "A", "a", "é", "～", "😀"]
ABSENT = object()
MALFORMED_VALUES = [ABSENT, None, "", " ", 7, True, {"a": [1]}, [1, "x"]]

DAY_OFFSETS = [-200, -120, -92, -61, -61, -40, -28, -3, 0, 2, 2, 30]
VALID_TIMESTAMPS = [
    0,
    "0",
    "2026",
    -5,
    1767225600000.75,
    "2025-12-04",
    "2025-03-09 02:30:00",
    "0001-01-01T00:00:00Z",
]
VALID_TIMESTAMPS += [
    "2026-01-01T05:30:00+05:30",
    "2025-12-31T23:59:59.9999999Z",
    "2025-12-31T20:15:00.5-03:45",
]
INVALID_TIMESTAMPS = [
    "2025-02-30T10:00:00Z",
    "2026-01",
    "-5",
    "2026-01-01T24:00:00",
    "9" * 20,
    "soon",
    False,
    [0],
]
AMOUNTS = [
    "100",
    "0.005",
    "-0.005",
    "33.335",
    "1e3",
    ".5",
    "7.",
    "+2",
    "0",
    12,
    2.5,
    "1e15",
    "1e-400",
]
AMOUNTS += ["NaN", "12d", " 5", "5\n", "1e999", "0x10", "1_000"]
STAGES = ["lead", "demo", "Demo", "closed_won", "closed_lost"]
NAMES = [
    "Acme Works",
    "acme  works ",
    "Acme Work",
    "Acme Worx",
    "ab",
    "aaa",
    "aaaa",
    "😀😀😀x",
    "Zeta Holding",
]

PROPERTIES = {
    "contacts": {
        "email": [
            "a@x.test",
            " A@X.test ",
            "b@y@x.test",
            "c@",
            "@y.test",
            "none",
            "d@www.y.test",
        ],
        "phone": ["+1 234 5678", "(1) 234-5678", "123456", "٠١٢٣٤٥٦٧", "7654321"],
        "firstname": ["Zoë", 'say "hi"'],
    },
    "companies": {
        "name": NAMES,
        "domain": ["x.test", "WWW.x.test ", "www.www.y.test", "y.test"],
        "industry": ["media", "retail"],
    },
    "deals": {
        "dealname": ["Plan", "tab\there"],
        "amount": AMOUNTS,
        "dealstage": STAGES,
        "pipeline": IDS[:4],
        "closedate": [
            value
            for value in VALID_TIMESTAMPS + INVALID_TIMESTAMPS
            if isinstance(value, str)
        ],
        "score.v2": [5, "5", "true"],
        'ré"gion': ["north", "North"],
    },
    "tickets": {
        "subject": ["Outage", "typo"],
        "content": ["word " * 3000],
        "hs_pipeline": ["desk", "all"],
        "hs_pipeline_stage": ["new", "closed", "Closed"],
        "hs_ticket_priority": ["LOW", "low", "HIGH "],
    },
    "line_items": {
        "name": ["Kit", "kit", "Seat"],
        "hs_product_id": ["1", "2"],
        "quantity": ["1", "2.5", "3", "a few"],
        "price": ["33.33", "100", "99.99"],
        "amount": AMOUNTS,
    },
}


class EdgeCaseTableBuilder:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, values: list, max_count: int) -> list:
        return self.random.choices(values, k=self.random.randint(0, max_count))

    def fields(self, **choices: list) -> dict:
        sampled = {
            name: self.pick(MALFORMED_VALUES if self.chance(0.15) else values)
            for name, values in choices.items()
        }
        return {name: value for name, value in sampled.items() if value is not ABSENT}

    def time(self) -> datetime:
        return make_timestamp(
            days=self.pick(DAY_OFFSETS), milliseconds=self.pick([-1, 0, 0, 1])
        )

    def stated_time(self, invalid_rate: float = 0.01):
        if self.chance(invalid_rate):
            return self.pick(INVALID_TIMESTAMPS)
        timestamp = self.time()
        return self.pick(
            [
                timestamp.isoformat(),
                int(timestamp.timestamp() * 1000),
                self.pick(VALID_TIMESTAMPS),
                None,
            ]
        )

    def entries(self) -> list:
        return [
            self.pick([{"id": id}, {"id": id}, {"id": 10}, {}, None])
            for id in self.some(IDS, 3)
        ]

    def record(self, resource: str, id: str) -> dict:
        if resource == "engagements":
            header = self.fields(
                type=["CALL", "EMAIL", "MEETING", "call"], ownerId=[1, 2, "3"]
            )
            header |= {
                "id": id,
                "timestamp": self.stated_time(0.1),
                "lastUpdated": self.stated_time(),
            }
            return {
                "engagement": header,
                "associations": self.fields(dealIds=[self.some([*IDS, 1, None], 4)]),
            }
        record = {
            "id": id,
            "updatedAt": self.pick([self.stated_time(), self.stated_time(), ""]),
        }
        record |= self.fields(
            archived=[False, False, True], createdAt=[self.stated_time(0.1)]
        )
        if resource == "owners":
            return record | self.fields(email=["o@x.test"], firstName=["Ola"])
        if resource == "pipelines":
            stages = [
                self.fields(
                    id=[stage],
                    metadata=[self.fields(probability=["0.25", 0.5, "1", "1.5", "0"])],
                )
                for stage in self.some(STAGES, 6)
            ]
            return record | self.fields(
                label=["Direct", "Partners"], stages=[stages, [None, *stages]]
            )
        last_modified = {
            self.pick(["hs_lastmodifieddate", "lastmodifieddate"]): self.pick(
                [0, "", "2025-12-04", None]
            )
        }
        record |= self.fields(
            properties=[self.fields(**PROPERTIES[resource]) | last_modified]
        )
        if resource == "deals":
            companies = self.fields(results=[self.entries()])
            if self.chance(0.15):
                companies["paging"] = {"next": {"after": "a0"}}
            record["associations"] = {"companies": companies}
        return record

    def spoiled(self, text: str) -> str | None:
        if not self.chance(0.05):
            return text
        return self.pick(
            [
                None,
                text[:-1],
                text + " junk",
                "<html>",
                '{"results": {}}',
                f"[{text}]",
                "",
            ]
        )

    def listing(self, resource: str) -> list:
        records = [self.record(resource, id) for id in self.some([*IDS, 2**60 + 1], 5)]
        if self.chance(0.15):
            null_id_record = {
                "id": None,
                "engagement": {"id": 7},
                "updatedAt": self.time().isoformat(),
            }
            records.append(
                self.pick([null_id_record, null_id_record, null_id_record, None, 5, {}])
            )
        return records

    def continuations(self, parent_page: dict, records: list) -> list[dict]:
        page_key = {
            name: parent_page[name] for name in ("tenant_id", "scan_id", "page_no")
        }
        deal_ids = {
            str(deal["id"]) for deal in records if "paging" in json.dumps(deal)
        } | {"unlisted"}
        pages = []
        for deal_id in sorted(deal_ids):
            n_pages = self.pick([0, 1, 1, 1, 2, 2, 3, 3])
            for index in range(n_pages):
                after = (
                    "a0"
                    if self.chance(0.05)
                    else f"a{index + 1}" if index + 1 < n_pages else None
                )
                text = self.spoiled(
                    body(self.entries(), "more" if self.chance(0.03) else after)
                )
                pages.append(
                    make_association_page(deal_id, index, [], body=text, **page_key)
                )
        return pages

    def chain(self, key: dict) -> tuple[list[dict], list[dict]]:
        pages = []
        association_pages = []
        n_pages = self.pick([1, 1, 1, 2, 3, 8])
        for page_no in range(n_pages):
            after = f"c{page_no + 1}" if page_no + 1 < n_pages else None
            if self.chance(0.08):
                after = self.pick([None, "c1", f"c{page_no}", f"c{page_no + 2}", 4])
            records = self.listing(key["resource"])
            text = body(records, after)
            if key["resource"] == "engagements":
                text = json.dumps(
                    {
                        "results": records,
                        "hasMore": after is not None,
                        "offset": after or 0,
                    }
                )
            page = make_page(
                page_no, [], body=self.spoiled(text), extracted_at=self.time(), **key
            )
            if self.chance(0.03):
                page["request_cursor"] = self.pick([None, "c1"])
            if key["resource"] == "deals":
                association_pages += self.continuations(page, records)
            if not self.chance(0.04):
                pages.append(page)
        return pages, association_pages

    def commits(self, key: dict) -> list[dict]:
        return [
            make_commit(
                page_no,
                self.pick([0, 1, 2]),
                more=self.chance(0.7),
                max_updated_at=self.pick([None, self.time()]),
                committed_at=make_timestamp(
                    minutes=self.pick([0, 10, 20, 30, 60]),
                    milliseconds=self.pick([-1, 0, 0, 1]),
                ),
                **key,
            )
            for page_no in self.pick([[], [], [], [0], [0, 1], [1], [0, 1, 3, 4]])
        ]

    def history(self, runs: list[dict]) -> list[dict]:
        rows = []
        for resource in RESOURCES:
            for id in self.random.sample(IDS, 12):
                payloads = [self.record(resource, id) for _ in range(3)]
                variants = [
                    (payload, self.some(IDS, 3) if resource == "deals" else [])
                    for payload in payloads
                ]
                for _ in range(self.pick([1, 1, 2, 3, 12])):
                    run, timestamps = self.pick(runs), {
                        "updated_at": self.time(),
                        "extracted_at": self.time(),
                    }
                    batch_id = make_batch_id(
                        self.pick([0, 1]), resource, run["scan_id"], run["tenant_id"]
                    )
                    rows += [
                        timestamps
                        | {name: run[name] for name in ("tenant_id", "scan_id")}
                        | {
                            "id": id,
                            "resource": resource,
                            "company_ids": company_ids,
                            "batch_id": batch_id,
                        }
                        | {
                            "properties": json.dumps(
                                payload.get("properties", payload), sort_keys=True
                            )
                        }
                        | {"payload": json.dumps(payload, sort_keys=True)}
                        | {"archived": payload.get("archived") is True}
                        for payload, company_ids in self.random.sample(
                            variants, self.pick([1, 1, 2])
                        )
                    ]
        return rows

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def build(self) -> dict[str, list[dict]]:
        runs, pages, association_pages, commits, history = [], [], [], [], []
        for tenant in TENANTS:
            tenant_runs = [
                make_run(
                    f"run-{len(runs) + index}",
                    status,
                    {self.pick(RESOURCES), self.pick([*RESOURCES, *["deals"] * 4])},
                    tenant_id=tenant,
                    created_at=make_timestamp(
                        days=self.pick(DAY_OFFSETS), microseconds=self.pick([0, 999])
                    ),
                )
                for index, status in enumerate(STATUSES)
            ]
            for run in tenant_runs:
                run["resources"].sort()
                for resource in sorted({*run["resources"], self.pick(RESOURCES)}):
                    key = {
                        "tenant_id": tenant,
                        "scan_id": run["scan_id"],
                        "resource": resource,
                    }
                    new_pages, new_association_pages = self.chain(key)
                    pages += new_pages
                    association_pages += new_association_pages
                    commits += self.commits(key)
            runs += tenant_runs
            history += self.history(tenant_runs)
        property_types = {
            "amount": "number",
            "closedate": "datetime",
            "score.v2": "bool",
            "unused": "string",
        }
        return {
            "scan_runs": runs,
            "api_pages": self.with_repeats(pages),
            "association_pages": self.with_repeats(association_pages),
            "page_commits": self.with_repeats(commits),
            "record_history": self.with_repeats(history),
            "sync_watermarks": [
                make_watermark(self.time(), resource, tenant)
                for tenant in TENANTS
                for resource in self.random.sample(RESOURCES, 6)
            ],
            "run_removals": [
                {
                    "scan_id": run["scan_id"],
                    "tenant_id": self.pick(TENANTS),
                    "requested_at": self.time(),
                }
                for run in self.with_repeats(runs)
            ],
            "property_definitions": [
                {
                    "tenant_id": tenant,
                    "property": name,
                    "value_type": value_type,
                    "choices": choices,
                }
                for tenant, choices in zip(TENANTS, [["lead", "demo"], None])
                for name, value_type in (
                    property_types | {"dealstage": "enumeration"}
                ).items()
            ],
        }
