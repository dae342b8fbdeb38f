"""Texts that the business rules and the fulfilment report write.

These strings are part of the data contract with downstream consumers and
must stay exactly as they are, spelling included.
"""

# Rule messages: (validation_msg, exception_msg) per rule, in rule order.
BAD_DEBT = (
    "Unable to process. Account in bad debt",
    "Business rule - Dismissed request - account in bad debt",
)
INCOMPLETE_ADDRESS = (
    "Unable to process. Incomplete address fields",
    "Business rule - Dismissed request - incomplete address fields",
)
MISSING_NAME = (
    "Patient Name is missing.",
    "Business rule - Dismissed request - Patient Name is missing",
)
NO_CHARGES = (
    "Unable to process. Charges and payments data unavailable.",
    "Business rule - Under review request - charges and payments data unavailable",
)

# Outcome description of a request whose template file is not in the folder.
TEMPLATE_MISSING = "Charity template file does not exists on the charity template file location mentioned."

# Separator between accumulated messages.
MESSAGE_SEPARATOR = "; "

PASS = "Pass"
FAIL = "Fail"

# State codes.
STATUS_PENDING = 1
STATUS_IN_REVIEW = 2
STATUS_DISMISSED = 3
STATUS_COMPLETED = 4
STAGE_NEW = 0
STAGE_INDEXED = 1
UNLOCKED = 0
LOCKED = 1

# Fulfilment steps that can fail, in the order a request meets them.
STEPS = ("index_write", "stage_update", "delivery", "status_update")
