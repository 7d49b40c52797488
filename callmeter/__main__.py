"""Entry point for `python -m callmeter` and for spark-submit."""

from callmeter.cli import main

if __name__ == "__main__":
    main()
