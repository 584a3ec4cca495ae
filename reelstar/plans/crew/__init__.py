"""Analysis of full movie crews, which the star schema reduces to one director per movie."""
