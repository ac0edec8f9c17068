"""Lists of names for telling personal data from other capitalised words.

Names that are also common words at the start of a sentence are left out.
"""

from __future__ import annotations

#: given names and surnames
NAMES = frozenset(
    """
    aaron abdul adam adriana ahmed aisha alan albert alejandro alessandro alexander alexandra alice alicia amanda amelia amy ana
    andrea andreas andrew andrey angela anita anna anne antoine antonio anthony arthur ashley barbara beatrice benjamin bernard beth
    brandon brenda brian bruno camille carla carlos carmen carol caroline catherine cecilia charles charlotte chiara chloe christian
    christina christine christopher claire claudia claus cynthia daniel daniela david deborah denise dennis diana diego dmitri dominique
    donald donna dorothy edward elena eleanor elisabeth elizabeth ella emily emma enrique eric erika esther ethan eva evelyn fatima
    felipe fernando florian francesca francesco francisco franz frederick fatou gabriel gary george georgia gerald gerhard giovanni
    giulia gregory guillaume gustavo hannah hans harold hassan heather heidi heinrich helen helena henry hiroshi ibrahim igor ines
    ingrid irene isabel isabella ivan jacob jacqueline jacques james jamal jan jane janet jason javier jean jeffrey jennifer jeremy
    jessica joan joao johann johannes john jonathan jorge jose joseph joshua juan judith julia julian julie jurgen kamal karen karin karl
    katarzyna katherine kathleen kathryn keiko kenneth kevin khalid kimberly klaus krzysztof lars laura lauren leila leonardo linda
    lisa louis louise lucas lucia luis lukas madison magdalena manuel marco margaret maria marie marina mario marta martha martin mary
    matteo matthew matthias megan mehmet melissa michael michel michelle miguel mikhail miriam mohamed mohammed monica monika nadia
    nancy natalia nathan nicholas nicolas nicole nikolai nina noah nora olga oliver olivia omar oscar pablo pamela paolo patricia patrick
    paul paula pedro peter petra philip philippe pierre piotr priya rachel rafael rahul ralph raymond rebecca ricardo richard robert
    roberto roger ronald rosa ruth ryan samantha samuel sandra sara sarah scott sebastian sergei sharon shirley simone sofia sophia sophie
    stefan stephanie stephen steven susan svetlana sven tatiana teresa thomas timothy tomasz ursula valentina vanessa veronica victoria
    vincent virginia vladimir walter wei wendy william wolfgang yasmin yuki yusuf zoe
    adams ali allen alvarez anderson bauer becker bernard brown campbell carter castro chen clark cohen collins cruz davies davis diaz
    dubois dupont durand edwards evans fernandez ferrari fischer fournier garcia gomez gonzalez gutierrez hernandez hoffmann huang hughes
    ivanov jackson jensen johansson johnson jones keller khan kim kowalski kumar lambert laurent lefebvre lewis lopez martinez mendoza
    meyer miller mitchell moore morales moreau moreno morgan muller murphy nakamura nelson nguyen nielsen novak ortiz patel perez petrov
    phillips popov ramirez ramos reyes richter rivera roberts robinson rodriguez romero rossi roux ruiz russo sanchez santos sato
    schmidt schneider schulz schwarz silva simon singh smith smirnov sullivan suzuki tanaka taylor thompson torres tran wagner wang weber
    williams wilson wright yamamoto yilmaz zhang zimmermann
    """.split()
)

#: last words of street names, and first ones where the kind of street comes first
STREETS = frozenset("avenue boulevard calle chaussée crescent lane platz road rue square straße strasse street via weg".split())

#: words of public names: organisations, documents, places, days and months
PUBLIC = frozenset(
    """
    act agency api april association august bank board college commission committee company conference corp corporation council court
    december department east english european february federal foundation free french friday general german gmbh gnu government group
    inc institute international internet january journal july june kingdom law league library license licence limited ltd ministry monday
    museum national nations new news north november october office open park party policy privacy project public republic research river
    saturday school science september service services society software south state states sunday system terms thursday treaty tuesday
    union united university war web wednesday west wide world
    """.split()
)
