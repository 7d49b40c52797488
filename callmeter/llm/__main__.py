"""Entry point for `python -m callmeter.llm`."""

from callmeter.llm.cli import main

if __name__ == "__main__":
    main()
