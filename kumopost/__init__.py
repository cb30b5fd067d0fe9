"""Stock screening, quiz extraction and alert delivery as Spark jobs."""

from kumopost.rules import QuizRules, ScreenRules

__all__ = ["QuizRules", "ScreenRules"]
