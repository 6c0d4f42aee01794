"""CLI entry point for ``python -m rainlane`` and ``spark-submit rainlane/__main__.py``."""

from rainlane.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
