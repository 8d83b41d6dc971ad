"""CLI entry point for ``python -m lagcast`` and ``spark-submit``."""

from lagcast.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
