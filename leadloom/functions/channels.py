"""Mapping of CRM tracking tags and free-text send sheet values to the four report channels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.reuse import reusable
from leadloom.functions.text import normalize

WHATSAPP, EMAIL, RCS, PUSH = CHANNELS = (
    "WhatsApp",
    "Email",
    "RCS",
    "Push Notification",
)
OTHER_CHANNEL = "Other"

# Normalised tag values that map directly to a channel.
WHATSAPP_SOURCES = ("gupshup", "whtsapp")
EMAIL_TAGS = ("email", "emailer", "newsletter")
# Patterns matched against the send sheet's channel text, in order of precedence.
SEND_CHANNEL_PATTERNS = {
    WHATSAPP: "gupshup|whatsapp",
    EMAIL: "email",
    RCS: "rcs",
    PUSH: "push",
}


@reusable
def crm_channel(
    source: Column | str = "marketing_source", medium: Column | str = "marketing_medium"
) -> Column:
    """Return a lead's acquisition channel, or null if it matches no campaign channel.

    Source "whatsapp" matches only with a different, non-null medium: whatsapp/whatsapp is excluded from
    campaign results, and a null medium can't be distinguished from it. The first matching rule takes precedence.
    """
    source = normalize(source)
    medium = normalize(medium)
    return (
        F.when(
            source.isin(*WHATSAPP_SOURCES)
            | ((source == "whatsapp") & (medium != "whatsapp")),
            WHATSAPP,
        )
        .when(source.isin(*EMAIL_TAGS) | medium.isin(*EMAIL_TAGS), EMAIL)
        .when(source.contains("rcs") | medium.contains("rcs"), RCS)
        .when(source.contains("push"), PUSH)
    )


@reusable
def send_channel(channel: Column | str = "channel") -> Column:
    """Return the report channel of a send, or null for unmapped channels such as SMS."""
    text = F.lower(channel)
    return F.coalesce(
        *(
            F.when(text.rlike(pattern), name)
            for name, pattern in SEND_CHANNEL_PATTERNS.items()
        )
    )
