"""Command line: ``python -m starforge <command> ...``.

Commands:

``refresh RAW WAREHOUSE``
    Run every warehouse stage that has new input and print the row count of
    each produced table (nothing when no new order or line file landed).
``preview WAREHOUSE``
    Print the export's row count and a repeatable five-row preview.
``gate RAW``
    Print how many new order/line file versions wait for the silver stage.

``RAW`` is the folder of landed tables, ``WAREHOUSE`` the warehouse folder.
The session comes from ``spark-submit`` / the environment; checkpoints go
to ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from starforge.plans import ledger, warehouse
from starforge.session import build_session
from starforge.sources.raw import RawLayer


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starforge")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh")
    refresh.add_argument("raw")
    refresh.add_argument("warehouse")
    preview = sub.add_parser("preview")
    preview.add_argument("warehouse")
    gate = sub.add_parser("gate")
    gate.add_argument("raw")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        raw = RawLayer(spark, args.raw)
        wh = warehouse.Warehouse(spark, args.warehouse, ledger_base=raw.table("load_ledger"))
        wh.refresh(raw, raw.table("landed_files")).show(truncate=False)
    elif args.command == "preview":
        wh = warehouse.Warehouse(spark, args.warehouse)
        exported = wh.export()
        if exported is None:
            print("no export yet")
            return
        print(f"rows: {exported.count()}")
        wh.export_preview().show(truncate=False)
    elif args.command == "gate":
        ledger.trigger_file_gate(spark, args.raw).show()


if __name__ == "__main__":
    main()
