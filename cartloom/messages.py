"""Error messages for rejected requests. Clients match on the exact wording."""

# Catalog uploads; %d is the zero-based line number and %s the product's name.
FILE_MISSING = "Field file is missing."
WRONG_FIELD_COUNT = "Incorrect number of values on line %d."
EMPTY_PRICE = "Incorrect quantity on line %d."
WRONG_PRICE = "Incorrect price on line %d."
PRODUCT_EXISTS = "Product %s already exists."

# Price lists; %d is the zero-based line number.
PRICED_PRODUCT_UNKNOWN = "Invalid product on line %d."

# Order requests; %d is the zero-based position of the item.
REQUESTS_MISSING = "Field requests is missing."
PRODUCT_ID_MISSING = "Product id is missing for request number %d."
QUANTITY_MISSING = "Product quantity is missing for request number %d."
INVALID_PRODUCT_ID = "Invalid product id for request number %d."
INVALID_QUANTITY = "Invalid product quantity for request number %d."
UNKNOWN_PRODUCT = "Invalid product for request number %d."
CUSTOMER_ADDRESS_MISSING = "Field address is missing."
INVALID_ADDRESS = "Invalid address."

# Payments, pick-ups and deliveries.
UNKNOWN_ACTION = "Unknown action."
UNAUTHORIZED = "Missing Authorization Header"
ORDER_ID_MISSING = "Missing order id."
INVALID_ORDER_ID = "Invalid order id."
ALREADY_PAID = "Transfer already complete."
INSUFFICIENT_FUNDS = "Insufficient funds"
COURIER_ADDRESS_MISSING = "Missing address."
NOT_PAID = "Transfer not complete."
WRONG_CUSTOMER = "Invalid customer account."
NOT_DELIVERABLE = "Delivery not complete."

# Sign-ups and deletions; %s is the field's name.
FIELD_MISSING = "Field %s is missing."
INVALID_EMAIL = "Invalid email."
INVALID_PASSWORD = "Invalid password."
EMAIL_EXISTS = "Email already exists."
UNKNOWN_USER = "Unknown user."
