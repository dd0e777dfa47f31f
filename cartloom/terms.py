"""Shop domain constants: statuses, escrow states, actions, roles and rates."""

from decimal import Decimal

# Order statuses. An order stays CREATED after payment and becomes PENDING on pick-up.
CREATED = "CREATED"
PENDING = "PENDING"
COMPLETE = "COMPLETE"

# Escrow states, in lifecycle order.
UNPAID = "Created"
PAID = "Paid"
IN_DELIVERY = "InDelivery"
DELIVERED = "Delivered"

# Order commands.
PAY = "pay"
PICK_UP = "pick_up"
DELIVER = "deliver"

# Roles by id, the role required for each command, and the role id assigned by each sign-up action.
ROLES = {1: "owner", 2: "customer", 3: "courier"}
COMMAND_ROLES = {PAY: "customer", PICK_UP: "courier", DELIVER: "customer"}
SIGN_UP_ROLES = {"register_customer": 2, "register_courier": 3}
DELETE = "delete"

# Payment terms.
WEI_PER_UNIT = 620_000_000_000_000
OWNER_SHARE = Decimal("0.8")
ROUNDING_ALLOWANCE = Decimal("0.10")
NO_COURIER = "0x0000000000000000000000000000000000000000"

# Limits of the shop's database columns.
MAX_TEXT_LENGTH = 256
MAX_QUANTITY = 2_147_483_647
