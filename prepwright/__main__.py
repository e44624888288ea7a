"""Entry point for ``python -m prepwright`` and for ``spark-submit``."""

from prepwright.cli import main

if __name__ == "__main__":
    main()
