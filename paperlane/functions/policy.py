"""Document taxonomy and routing policy.

The nine structural document types, in declaration order (the order breaks
ties), with their display labels, policy lane, treatment flags, question
domain and file-name prefix.  Operators take these as defaults; callers may
pass their own.
"""

from __future__ import annotations

# Structural type keys in declaration order.
DOC_TYPES = [
    "supplier_invoice",
    "purchase_order",
    "warranty_claim",
    "quality_inspection",
    "safety_incident",
    "hr_document",
    "shipping_manifest",
    "marketing",
    "supplier_contract",
]

# Display label a classifier may return for each type.
DISPLAY_LABELS = {
    "supplier_invoice": "Supplier invoice",
    "purchase_order": "Purchase order",
    "warranty_claim": "Warranty claim",
    "quality_inspection": "Quality inspection",
    "safety_incident": "Safety incident",
    "hr_document": "HR document",
    "shipping_manifest": "Shipping manifest",
    "marketing": "Marketing",
    "supplier_contract": "Supplier contract",
}

# Policy lane per type: ie = field extraction, ka = questions over prose,
# ie_ka = both, secure = masked and filed apart, archive = kept only.
POLICY_LANES = {
    "supplier_invoice": "ie",
    "purchase_order": "ie",
    "warranty_claim": "ie_ka",
    "quality_inspection": "ie_ka",
    "safety_incident": "secure",
    "hr_document": "secure",
    "shipping_manifest": "ie",
    "marketing": "archive",
    "supplier_contract": "ka",
}

LANES = ["ie", "ie_ka", "ka", "secure", "archive"]

# Treatment flags per type.
EXTRACT_TYPES = [
    "supplier_invoice",
    "purchase_order",
    "warranty_claim",
    "quality_inspection",
    "safety_incident",
    "shipping_manifest",
]
AUDIT_TYPES = ["warranty_claim", "quality_inspection"]
SECURE_TYPES = ["safety_incident", "hr_document"]

# Question domain of the prose lanes: contracts go to "contracts", every
# other ka / ie_ka document to "claims".
CONTRACT_DOMAIN_TYPES = ["supplier_contract"]
DOMAINS = ["claims", "contracts"]

# File-name prefix per type (doc ids look like WC-1012345).
PREFIXES = {
    "INV": "supplier_invoice",
    "PO": "purchase_order",
    "WC": "warranty_claim",
    "QIR": "quality_inspection",
    "SI": "safety_incident",
    "HR": "hr_document",
    "SM": "shipping_manifest",
    "MKT": "marketing",
    "CT": "supplier_contract",
}

SENSITIVE_LEVELS = ["confidential", "restricted"]

# Claim statuses and audit vocabulary.
NEEDS_REVIEW = "needs review"
WITHIN = "within warranty"
OUTSIDE = "outside window"

# Case actions and the status each one sets.
ACTION_STATUS = {
    "approve": "recovery approved",
    "escalate": "escalated",
    "dismiss": "dismissed",
    "reopen": "open",
}
