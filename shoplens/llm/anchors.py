"""Common words of English, German, French and Spanish."""

#: Words that occur in almost any text of their language and carry no subject.
COMMON_WORDS = frozenset("""
a about after all also an and any are as at be because been but by can could did do does for from had has have he her
his how i if in into is it its just like me more most my no not of on one only or other our out over she should so
some such than that the their them then there these they this to up was we were what when where which who will with
would you your
aber alle als am an auch auf aus bei bin bis das dass dem den der des die doch du durch ein eine einem einen einer
eines er es für hat hatte ich ihr im in ist ja kann mit nach nicht noch nur oder ohne sein seine sich sie sind so
über um und uns unter vom von vor war waren was wenn werden wie wir wird zu zum zur
à au aux avec ce ces cette comme dans de des donc du elle elles en est et été être il ils je la le les leur leurs lui
mais ne nous on ou où par pas plus pour que qui sa sans se ses si son sont sur tout un une vous y
al algo ante como con cuando de del desde donde dos el ella en entre era es esta está este esto fue ha hay la las le
lo los más me mi muy no nos o para pero por porque que quien se ser si sin sobre son su sus también te tiene todo un
una uno unos y ya yo
""".split())
