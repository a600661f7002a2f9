"""occurisk: Spark jobs that curate occupation records scored for automation
risk, report on them, prepare language-model advice prompts and turn the
advice text into structured rows."""

__version__ = "0.1.0"
