"""Run the report job: ``python -m stationstats INPUT ... --out DIR`` (see ``stationstats.cli``)."""

from stationstats.cli import main

if __name__ == "__main__":
    main()
