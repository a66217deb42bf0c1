"""CLI entry point for `python -m crm_lake` and `spark-submit`."""

from crm_lake.cli import main

if __name__ == "__main__":
    main()
