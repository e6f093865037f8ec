"""Models and prompts for summarizing and labeling chats."""

from deskloom.models.base import Model, StepModels
from deskloom.models.client import Completion, Request
from deskloom.models.hosted import HostedModel
from deskloom.models.keyword import KeywordModel
from deskloom.models.outline import OutlineModel
from deskloom.models.prompts import PRESETS, LabelPrompt, Prompts, SummaryPrompt

__all__ = [
    "PRESETS",
    "Completion",
    "HostedModel",
    "KeywordModel",
    "LabelPrompt",
    "Model",
    "OutlineModel",
    "Prompts",
    "Request",
    "StepModels",
    "SummaryPrompt",
]
