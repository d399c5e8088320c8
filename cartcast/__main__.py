"""Entry point for ``python -m cartcast``; also the script to pass to ``spark-submit``."""

from cartcast.cli import main

if __name__ == "__main__":
    main()
