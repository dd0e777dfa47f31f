"""Shop business rules as DataFrame transformations. Invalid requests produce error rows instead of exceptions."""
